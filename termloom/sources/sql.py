"""Ad hoc SQL over the vocabulary tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from termloom.vocabulary import Vocabulary


def query_vocabulary(
    vocabulary: Vocabulary, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query with ``:name`` parameters bound as typed values, never interpolated as text.

    The tables are exposed as CTEs scoped to this query, so session views are unaffected.
    Statements other than queries fail to parse.
    """
    tables = {
        "concept": vocabulary.concept,
        "concept_ancestor": vocabulary.ancestor,
        "concept_relationship": vocabulary.relationship,
        "concept_attribute": vocabulary.attribute,
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return vocabulary.concept.sparkSession.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **tables
    )
