"""Apply the vocabulary and code sets to patient records, by far the largest table.

Records can be heavily skewed toward a single code. Summaries therefore aggregate by code before
joining the vocabulary, and jobs that return records join against a precomputed code lookup table.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    pmod,
    struct,
    translate,
    trunc,
    unix_date,
)

from termloom.operators.lookups import (
    estimate_group_sizes,
    hybrid_join,
    prefilter_by_keys,
)
from termloom.operators.mapping import standard_concepts_by_code
from termloom.operators.members import get_member_concepts
from termloom.operators.skew import (
    broadcast_if_fits,
    fits_broadcast,
    lookup_join,
    get_rows_per_task,
    salted_join,
    split_hot_groups,
)
from termloom.sources.measures import get_write_metrics
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

CODE_KEY = ["vocabulary_id", "code"]
RECORD_COLUMNS = ("record_id", "person_id", "vocabulary_id", "code", "service_date")

# 4096 registers per sketch, for a standard error of 1.6%.
_SKETCH_PRECISION = 12

# Number of buckets, hashed by concept, for a person history that is too large for one task.
_HISTORY_BUCKETS = 1024

# Number of array elements treated as one row when sizing the tasks that count them.
_ENTRIES_PER_ROW = 5


def get_set_codes(code_sets: DataFrame) -> DataFrame:
    """Materialize the distinct codes of each built code set for :func:`tag_records`."""
    codes = code_sets.selectExpr(
        "set_id", "child_vocabulary_id AS vocabulary_id", "child_code AS code"
    )
    return materialize(codes.distinct())


def get_saved_set_codes(saved_sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the distinct vocabulary codes of each saved set's members."""
    members = materialize(get_member_concepts(saved_sets)).join(
        _get_concept_codes(vocabulary), "concept_id"
    )
    return materialize(members.select("id", *CODE_KEY).distinct())


def tag_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per record and matching set, joining on exact vocabulary and code."""
    return hybrid_join(records, codes, CODE_KEY).select("set_id", *records.columns)


def tag_distinct_records(
    stream: DataFrame, codes: DataFrame, existing_records: DataFrame
) -> DataFrame:
    """Deduplicate a stream of records and tag them as in :func:`tag_records`.

    A prefilter keeps nearly all unmatched records out of the shuffle and state store. If ``codes``
    is too large to broadcast, ``existing_records`` is used to estimate which keys need salting.
    """
    deduplicated = prefilter_by_keys(stream, codes, CODE_KEY).dropDuplicates()
    if fits_broadcast(codes):
        tagged = deduplicated.join(broadcast(codes), CODE_KEY)
    else:
        tagged = salted_join(
            deduplicated,
            codes,
            CODE_KEY,
            left_sizes=estimate_group_sizes(existing_records, CODE_KEY),
        )
    return tagged.select("set_id", *stream.columns)


def monthly_counts(tagged: DataFrame) -> DataFrame:
    """Count records per set and month, skipping null dates. Accepts batch or streaming input."""
    month = trunc("service_date", "month").alias("month")
    dated = tagged.filter("service_date IS NOT NULL")
    return dated.groupBy("set_id", month).agg(count("*").alias("records"))


def standardize_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per record and standard concept. Unmapped records get one row with nulls."""
    standard_concepts = materialize(standard_concepts_by_code(vocabulary))
    standardized = hybrid_join(records, standard_concepts, CODE_KEY, "left")
    return standardized.select(
        *records.columns, *standard_concepts.drop(*CODE_KEY).columns
    )


def find_unmapped_codes(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Find recorded codes with no standard concept and suggest likely matches for unknown codes.

    The codes are found first, so that only their records are shuffled to count distinct persons.
    """

    def normalize(column: str) -> Column:
        return translate(lower(column), " .", "").alias(f"loose_{column}")

    known_codes = _get_concept_codes(vocabulary)
    suggestions = known_codes.groupBy(*map(normalize, CODE_KEY)).agg(
        F.min("concept_id").alias("repair")
    )
    unmapped = materialize(
        _count_records_per_code(records)
        .join(standard_concepts_by_code(vocabulary), CODE_KEY, "left_anti")
        .join(
            known_codes.select(*CODE_KEY, lit(True).alias("known")).distinct(),
            CODE_KEY,
            "left",
        )
        .select("*", *map(normalize, CODE_KEY))
        .join(suggestions, [f"loose_{column}" for column in CODE_KEY], "left")
        .selectExpr(
            *CODE_KEY,
            "if(known, 'no_standard', 'unknown_code') AS reason",
            "records",
            "if(known, NULL, repair) AS likely_concept_id",
        )
    )
    # Include record_id so that one person's records get different salt values.
    return (
        hybrid_join(
            records.select(*CODE_KEY, "person_id", "record_id"), unmapped, CODE_KEY
        )
        .groupBy(*unmapped.columns)
        .agg(count_distinct("person_id").alias("persons"))
        .select(*CODE_KEY, "reason", "records", "persons", "likely_concept_id")
    )


def find_frequent_codes(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return codes that account for at least ``min_share`` of their vocabulary's records.

    There are few codes compared to records, so exact counts cost no more than a sketch would.
    """
    counts = materialize(_count_records_per_code(records))
    totals = counts.groupBy("vocabulary_id").agg(
        F.sum("records").alias("vocabulary_records")
    )
    shares = counts.join(materialize(totals), "vocabulary_id")
    return shares.filter(col("records") / col("vocabulary_records") >= min_share)


def count_records_per_concept(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each concept's records, with and without descendants, avoiding double counting."""
    return (
        _join_ancestor_concepts(_count_records_per_code(records), vocabulary)
        .groupBy("concept_id")
        .agg(
            expr("sum(if(own, records, 0)) AS own_records"),
            F.sum("records").alias("total_records"),
        )
    )


def approx_persons_per_concept(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Estimate distinct persons at or below each concept from per-code HyperLogLog sketches."""
    sketches = materialize(
        records.dropna(subset=[*CODE_KEY, "person_id"])
        .groupBy(*CODE_KEY)
        .agg(hll_sketch_agg("person_id", _SKETCH_PRECISION).alias("sketch"))
    )
    return (
        _join_ancestor_concepts(sketches.select(*CODE_KEY), vocabulary)
        .join(sketches, CODE_KEY)
        .groupBy("concept_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"))
    )


def cohorts(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the persons matching each set in :func:`get_saved_set_codes`, with counts and dates."""
    daily_counts = (
        _prefilter_by_codes(records.filter("person_id IS NOT NULL"), codes)
        .groupBy(*CODE_KEY, "person_id", "service_date")
        .count()
    )
    return (
        lookup_join(materialize(daily_counts), codes, CODE_KEY)
        .groupBy("id", "person_id")
        .agg(
            F.sum("count").alias("records"),
            count_distinct("service_date").alias("service_days"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )


def characterize(
    records: DataFrame,
    cohort_rows: DataFrame,
    vocabulary: Vocabulary,
    days: int,
    min_persons: int,
) -> DataFrame:
    """Count persons with a record per cohort (see :func:`cohorts`), period and standard concept.

    The periods are the ``days`` before and after a person's index date (their first match). Each
    person and index date is processed once across cohorts. Concepts are shuffled as one array per
    period, then counted by cohort. Rows with fewer than ``min_persons`` persons are dropped.
    """
    cohort_entries = materialize(
        cohort_rows.select("id", "person_id", "first_date").dropna()
    )
    cohort_sizes = cohort_entries.groupBy("id").agg(count("*").alias("cohort_persons"))
    cohort_sizes = materialize(
        cohort_sizes.filter(col("cohort_persons") >= min_persons)
    )
    index_dates = materialize(
        cohort_entries.join(broadcast_if_fits(cohort_sizes), "id", "left_semi")
        .groupBy("person_id", unix_date("first_date").alias("first_day"))
        .agg(collect_list("id").alias("ids"))
    )

    def build_period_concepts_sql(start_offset: int, end_offset: int) -> str:
        in_period = f"event -> event.day >= first_day + {start_offset} AND event.day <= first_day + {end_offset}"
        return f"array_distinct(filter(events, {in_period}).std_concept_id)"

    period_concepts = salted_join(
        index_dates,
        _build_person_histories(records, index_dates, vocabulary).hint("merge"),
        ["person_id"],
    )
    period_concepts = materialize(
        period_concepts.selectExpr(
            "ids",
            f"{build_period_concepts_sql(-days, -1)} AS before",
            f"{build_period_concepts_sql(1, days)} AS after",
        ),
        tight=True,
        sightings=expr("sum(bigint(size(ids)) * (size(before) + size(after)))"),
    )
    counts = _count_occurrences(period_concepts, cohort_sizes)
    return (
        counts.filter(col("count") >= min_persons)
        .join(cohort_sizes, "id")
        .join(vocabulary.concept, expr("std_concept_id = concept_id"))
        .selectExpr(
            *("id", "period", "std_concept_id", "concept_name", "domain_id"),
            "count AS persons",
            "cohort_persons",
            "count / cohort_persons AS share",
        )
    )


def compute_coverage(
    records: DataFrame, codes: DataFrame, set_ids: DataFrame
) -> DataFrame:
    """Count total codes, used codes, and matching records and persons for each set ``id``.

    Distinct persons are counted exactly using bitmaps over blocks of 64 ids, so a frequent code
    joins to each of its sets with one row per block instead of one per person.
    """
    bitmaps = materialize(
        _prefilter_by_codes(records, codes)
        .groupBy(*CODE_KEY, expr("shiftright(person_id, 6) AS block"))
        .agg(
            count("*").alias("records"),
            expr("bit_or(shiftleft(1L, int(person_id & 63))) AS persons"),
        )
    )
    match_counts = (
        lookup_join(bitmaps, codes, CODE_KEY)
        .groupBy("id", "block")
        .agg(F.sum("records").alias("records"), bit_or("persons").alias("persons"))
        .groupBy("id")
        .agg(
            F.sum("records").alias("records"),
            F.sum(bit_count("persons")).alias("persons"),
        )
    )
    used_codes = materialize(bitmaps.select(*CODE_KEY, lit(1).alias("used")).distinct())
    code_counts = (
        codes.join(used_codes, CODE_KEY, "left")
        .groupBy("id")
        .agg(count("*").alias("codes"), count("used").alias("used_codes"))
    )
    return (
        set_ids.join(code_counts, "id", "left")
        .join(match_counts, "id", "left")
        .fillna(0)
    )


def _build_person_histories(
    records: DataFrame, persons: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Collect each person's ``events``, keeping all dates of a standard concept in the same row."""
    code_mappings = materialize(
        standard_concepts_by_code(vocabulary).select(*CODE_KEY, "std_concept_id")
    )
    complete_records = records.select(
        "record_id", "person_id", "service_date", *CODE_KEY
    ).dropna()
    events = hybrid_join(
        prefilter_by_keys(complete_records, persons, ["person_id"]),
        code_mappings,
        CODE_KEY,
    )
    regular_events, hot_events = split_hot_groups(
        events.selectExpr(
            "person_id", "unix_date(service_date) AS day", "std_concept_id"
        ),
        estimate_group_sizes(complete_records, ["person_id"]),
    )
    bucketed = regular_events.withColumn("part", lit(0))
    if hot_events is not None:
        bucket = pmod(F.hash("std_concept_id"), lit(_HISTORY_BUCKETS))
        bucketed = bucketed.unionByName(
            hot_events.distinct().withColumn("part", bucket)
        )
    histories = bucketed.repartition("person_id", "part").groupBy("person_id", "part")
    event_list = collect_list(struct("day", "std_concept_id")).alias("events")
    return materialize(histories.agg(event_list).drop("part"))


def _count_occurrences(
    period_concepts: DataFrame, cohort_sizes: DataFrame
) -> DataFrame:
    """Count the arrays in ``period_concepts`` that contain each concept, per set and period.

    Most concepts occur once in a typical cohort, so map-side aggregation would save nothing. It
    does help for cohorts too large for one task, so those are not repartitioned first.
    """

    def count_concepts(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                "id", "stack(2, 'before', before, 'after', after) AS (period, seen)"
            )
            .selectExpr("id", "period", "explode(seen) AS std_concept_id")
            .groupBy("id", "period", "std_concept_id")
            .count()
        )

    regular_cohorts, hot_cohorts = split_hot_groups(
        period_concepts.selectExpr("explode(ids) AS id", "before", "after"),
        cohort_sizes.withColumnRenamed("cohort_persons", "rows"),
    )
    num_tasks = math.ceil(
        (get_write_metrics(period_concepts)["sightings"] or 0)
        / _ENTRIES_PER_ROW
        / get_rows_per_task(period_concepts)
    )
    parallelism = period_concepts.sparkSession.sparkContext.defaultParallelism
    counts = count_concepts(
        regular_cohorts.repartition(max(num_tasks, parallelism), "id")
    )
    return counts if hot_cohorts is None else counts.union(count_concepts(hot_cohorts))


def _get_concept_codes(vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.concept.selectExpr(
        "concept_id", "vocabulary_id", "concept_code AS code"
    )


def _prefilter_by_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter records to ``codes`` without shuffling them. A few false positives may remain."""
    distinct_codes = materialize(codes.select(*CODE_KEY).distinct())
    if not fits_broadcast(distinct_codes):
        return prefilter_by_keys(records, distinct_codes, CODE_KEY)
    return records.join(broadcast(distinct_codes), CODE_KEY, "left_semi")


def _count_records_per_code(records: DataFrame) -> DataFrame:
    return (
        records.dropna(subset=CODE_KEY)
        .groupBy(*CODE_KEY)
        .agg(count("*").alias("records"))
    )


def _join_ancestor_concepts(codes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Join each code once to each of its standard concepts (flagged ``own``) and their ancestors."""
    ancestors = vocabulary.closure(
        ancestor="concept_id", descendant="std_concept_id"
    ).join(vocabulary.concept, "concept_id", "left_semi")
    # The source closure table is missing a few self-referencing rows.
    self_pairs = vocabulary.concept.filter("standard_concept = 'S'").selectExpr(
        "concept_id", "concept_id AS std_concept_id"
    )
    code_mappings = standard_concepts_by_code(vocabulary).select(
        *CODE_KEY, "std_concept_id"
    )
    closure = materialize(self_pairs.unionByName(ancestors.drop("steps")))
    return (
        salted_join(
            materialize(codes.join(code_mappings, CODE_KEY)),
            closure,
            ["std_concept_id"],
        )
        .groupBy(*codes.columns, "concept_id")
        .agg(expr("bool_or(concept_id = std_concept_id) AS own"))
    )
