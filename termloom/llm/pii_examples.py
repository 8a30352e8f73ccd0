"""Synthetic PII training examples, built by inserting fake values into an unlabelled corpus."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from termloom.llm.pii_candidates import CUES, NON_PII_CUES
from termloom.llm.spans import CONTEXT_CHARS
from termloom.llm.texts import text_or_empty

# Template placeholders: a random digit (#), lowercase letter (~), uppercase letter (^), hex
# digit (%), alphanumeric character (*), optional letter (?) or optional digit (!).
_EMPTY_MARKER = "∅"
_ALPHABETS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": digits + ascii_lowercase + ascii_uppercase,
    "?": ascii_lowercase + 26 * _EMPTY_MARKER,
    "!": digits + 10 * _EMPTY_MARKER,
}
_WORD_TEMPLATE = "~" + 9 * "?"

# Context levels for the text preceding a value, also used as thresholds for labelling it as PII.
_HARMLESS_CUE, _NO_CUE, _CUE, _NEVER = range(4)

# Templates keyed by the PII kind they resemble and the minimum context level that makes them PII.
_VALUE_TEMPLATES = {
    ("email", _HARMLESS_CUE): (
        f"{_WORD_TEMPLATE}.{_WORD_TEMPLATE}@{_WORD_TEMPLATE}.~~?",
        f"{_WORD_TEMPLATE}é?.#!@{_WORD_TEMPLATE}!.{_WORD_TEMPLATE}.~~?",
        "^^^.##@^^^^#.^^^^^^^.^^^",
        f"{_WORD_TEMPLATE} @ {_WORD_TEMPLATE}.~~?",
        f"{_WORD_TEMPLATE} [at] {_WORD_TEMPLATE} [dot] ~~?",
        f"{_WORD_TEMPLATE}.{_WORD_TEMPLATE}(at){_WORD_TEMPLATE}.~~?",
        f"{_WORD_TEMPLATE} at {_WORD_TEMPLATE} dot ~~?",
    ),
    ("email", _NEVER): (
        f"{_WORD_TEMPLATE} at {_WORD_TEMPLATE}.~~?",
        f"{_WORD_TEMPLATE} at www.{_WORD_TEMPLATE}!.~~?",
        f"{_WORD_TEMPLATE} at {_WORD_TEMPLATE}.^{_WORD_TEMPLATE}",
        f"{_WORD_TEMPLATE} at #!.##",
        f"{_WORD_TEMPLATE}@#.#!.#",
        "## @ #.##",
    ),
    ("ip", _NO_CUE): ("1##.##.#.1##", "##.1##.1##.##", "1##[.]##[.]#[.]##"),
    ("ip", _HARMLESS_CUE): (
        "2%%%:%%%%:%%%:%%%%:%:%%%%:%%%:%%%%",
        "2%%%:%%%::%%%%:%",
        "fe80::%%%",
    ),
    ("ip", _NEVER): (
        "##:##:##",
        "#:##:##",
        "#.4##.###.###",
        "9##.##.#.1##",
        "~~~::%%%",
    ),
    ("card", _NO_CUE): (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    ("card", _CUE): ("#" * 13, "#" * 14, "#" * 15, "#" * 18, "#" * 19),
    ("card", _NEVER): ("#." + "#" * 16, "^^" + "#" * 16, "19## 19## 20## 20##"),
    ("phone", _HARMLESS_CUE): (
        "(###) ###-####",
        "+# (###) ###-####",
        "+## ## ########",
    ),
    ("phone", _NO_CUE): (
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    ("phone", _CUE): ("#" * 10, "#" * 11, "###-####", "### ### ####", "### ### ###"),
    ("phone", _NEVER): (
        "20##-0#-1#",
        "20##-0#-1# ##:##",
        "1#.0#.19##",
        "0#/1#/20##",
        "19##-20##",
        "#.###.###",
        "## ### ###",
        "####.####",
        "978-#-###-#####-#",
        "##.#.#####.###",
        " ".join(["#"] * 9),
        " ".join(["#!"] * 7),
        " ".join(["#!.#!"] * 4),
    ),
    ("ssn", _NO_CUE): ("###-##-####",),
    ("ssn", _CUE): ("#" * 9, "### ## ####"),
    ("iban", _NO_CUE): (
        "^^## #### #### #### #### ##",
        "^^##^^^^" + "#" * 14,
        "^^" + "#" * 20,
    ),
    ("iban", _NEVER): ("^^##^^######",),
    ("secret", _NO_CUE): ("~~~_#" + "*" * 35, "~~_~~~~_#" + "*" * 23),
    ("secret", _CUE): (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "#" + "*" * 39,
        "^^^^#" * 4,
        "A#F##" * 8,
    ),
    ("secret", _NEVER): ("~~~/~~~~~/20##/~~~~~~-~~~~~", "~~~~~~_~~~~~_~~~~~~_v#"),
}
_CUE_SEPARATORS = (" ", ": ", "=", ' = "', " number ", " is ", " no. ", " #")
_PREFIXES = (" ", " ", "\n", ", ", ": ", ' "')
_SUFFIXES = (" ", " ", ". ", ", ", "\n", '" ', "! ")


def generate_synthetic_examples(
    docs: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts, each with one synthetic value and ground-truth ``spans``.

    The surrounding text is sampled from up to ``count`` rows of ``docs``. Digits and at signs are
    stripped from it to avoid introducing unlabelled PII.
    """
    text = text_or_empty("text")
    text_hash = xxhash64(lit(seed), "text")
    passage = substring(
        text, pmod(text_hash, length(text) + 1).cast("int"), 2 * CONTEXT_CHARS
    )
    sample = docs.select(
        text_hash.alias("draw"), translate(passage, "0123456789@", "").alias("prose")
    )
    passages = array_append(sort_array(collect_list("prose")), "")
    examples = (
        sample.orderBy("draw")
        .limit(count)
        .agg(passages.alias("passages"))
        .selectExpr(
            f"posexplode(transform(sequence(1, {count}), i -> passages[i % size(passages)]))"
            " AS (example, prose)"
        )
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )

    def seeded_choice(choices: Column, salt: Column | str) -> Column:
        choice_hash = xxhash64(lit(seed), "example", lit(salt))
        return choices[pmod(choice_hash, size(choices)).cast("int")]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = map_from_arrays(
            lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values()))
        )
        return coalesce(seeded_choice(split(alphabets[char], ""), position), char)

    templates = [
        (*key, variant)
        for key, variants in _VALUE_TEMPLATES.items()
        for variant in variants
    ]
    kind, min_context, template = (
        seeded_choice(lit(list(field)), "format") for field in zip(*templates)
    )
    cues = map_from_arrays(
        lit(list(CUES)), lit([list(words) for words in CUES.values()])
    )
    context = seeded_choice(lit([_HARMLESS_CUE, _NO_CUE, _NO_CUE, _CUE]), "context")
    examples = examples.withColumns({"kind": kind, "context": context})

    context = col("context")
    cue_choices = when(context == _CUE, cues[col("kind")]).otherwise(
        lit(list(NON_PII_CUES))
    )
    cue_prefix = concat(
        lit(" "),
        seeded_choice(cue_choices, "cue"),
        seeded_choice(lit(list(_CUE_SEPARATORS)), "joint"),
    )
    plain_prefix = when(
        context == _NO_CUE, seeded_choice(lit(list(_PREFIXES)), "opening")
    )
    head = concat(left("prose", lit(CONTEXT_CHARS)), plain_prefix.otherwise(cue_prefix))
    value = array_join(
        array_remove(transform(split(template, ""), fill_placeholder), _EMPTY_MARKER),
        "",
    )
    return examples.select(
        "kind",
        head.alias("head"),
        value.alias("value"),
        seeded_choice(lit(list(_SUFFIXES)), "closing").alias("closing"),
        substring("prose", CONTEXT_CHARS + 1, CONTEXT_CHARS).alias("tail"),
        (context >= min_context).alias("is_personal"),
    ).selectExpr(
        "head || value || closing || tail AS text",
        "if(is_personal, array(struct(kind, length(head) AS start, length(head || value) AS end)),"
        " array()) AS spans",
    )
