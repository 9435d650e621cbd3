"""Corpus-wide pseudonymization of personal data (PII) with consistent, unique surrogates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.llm.columns import let, expand_struct
from farebook.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    OTHER_NAME,
    parse_entity,
    build_mention_pattern,
)
from farebook.llm.surrogates import format_like_mention, interleave, generate_surrogate
from farebook.operators.joins import balanced_join, join_summary
from farebook.sources.scratch import (
    release,
    stash,
    materialize_with_metrics,
    unique_name,
)

_MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and add the list of inserted ``surrogates``.

    Names, secrets, street, email and network addresses, and phone, card, bank account and social
    security numbers are replaced with surrogates of the same kind, format, script and gender. Each
    entity maps to one surrogate across all documents, regardless of formatting. Distinct entities
    get distinct surrogates and, except for given names, no surrogate matches a real entity in the
    corpus.

    Anyone who knows ``key`` can test guesses about the original values. The key appears in query
    plans, so treat plans and event logs as secret too.

    Surrogates are computed inline. Only the few entities whose first surrogate collided are joined
    to the texts, so even a value found in a third of all documents does not cause join skew.

    Texts without personal data, including null and empty ones, are unchanged and have no
    surrogates. Long texts are not truncated. IDs are not read, duplicate rows get the same result,
    and surrogate collisions resolve to the smaller entity. Empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("text")
    text_hash = unique_name("text_hash")
    retries = unique_name("retries")
    mentions = F.array_distinct(
        F.regexp_extract_all(text, build_mention_pattern(text), 0)
    )
    hashed = docs.withColumn(text_hash, F.xxhash64(text))
    entities = hashed.select(text_hash, F.explode_outer(mentions).alias("mention"))
    entities = stash(
        entities.dropna().select(
            text_hash, parse_entity(F.col("mention")).alias("entity")
        )
    )

    attempt_map = F.map_from_entries(
        F.collect_set(F.struct("entity", "attempt"))
    ).alias(retries)
    attempt_results = _resolve_collisions(entities.select("entity"), key)
    reassigned = reduce(DataFrame.union, attempt_results).filter(
        F.col("has_won") & (F.col("attempt") > 0)
    )
    retries_by_text = (
        join_summary(entities, reassigned, ["entity"])
        .groupBy(text_hash)
        .agg(attempt_map)
    )
    hashed = join_summary(hashed, retries_by_text, [text_hash], "left")
    release(entities, *attempt_results)

    rewritten = let(
        build_mention_pattern(text),
        lambda pattern: _replace_mentions(text, pattern, F.col(retries), key),
    )
    return expand_struct(hashed, rewritten).drop(text_hash, retries)


def _resolve_collisions(entities: DataFrame, key: str) -> list[DataFrame]:
    """Retry colliding surrogates, and return one materialized DataFrame per ``attempt``.

    Each row holds a pending ``entity``, its candidate surrogate (``claim``) and whether it was
    accepted (``has_won``). A candidate is rejected if it is a real value, is already assigned, or
    is also a smaller entity's candidate. Given names are skipped because their surrogates are a
    permutation. Only the first attempt shuffles all values; later attempts look up their few
    candidates among them.
    """
    entity = F.col("entity")
    pending = originals = stash(
        entities.filter(entity["kind"] != GIVEN_NAME).distinct()
    )
    name_col = F.explode(F.split(F.lit(" ".join(GIVEN_NAMES.values())), " ")).alias(
        "value"
    )
    given_names = entities.sparkSession.range(1).select(
        F.lit(OTHER_NAME).alias("kind"), name_col
    )
    reserved = originals.toDF("claim").union(
        given_names.select(F.struct("kind", "value"))
    )
    # Reserved values have a null entity, so they sort before all candidates.
    is_first = F.row_number().over(Window.partitionBy("claim").orderBy(entity)) == 1
    attempt_results = []
    for attempt in range(_MAX_ATTEMPTS):
        candidate = entity.withField(
            "value", generate_surrogate(entity, F.lit(attempt), key)
        )
        candidates = pending.withColumns(
            {"claim": candidate, "attempt": F.lit(attempt)}
        )
        blocked = (
            balanced_join(reserved, candidates, ["claim"], "left_semi")
            if attempt
            else reserved
        )
        combined = candidates.unionByName(blocked, allowMissingColumns=True)
        result, metrics = materialize_with_metrics(
            combined.withColumn("has_won", is_first).filter(entity.isNotNull()),
            n_lost=F.count_if(~F.col("has_won")),
        )
        attempt_results.append(result)
        if not metrics["n_lost"]:
            release(originals)
            return attempt_results
        pending = result.filter(~F.col("has_won")).select("entity")
        reserved = reserved.union(result.filter("has_won").select("claim"))
    raise ValueError(
        f"{metrics['n_lost']} entities are of formats that have no unused value left"
    )


def _replace_mentions(
    text: Column, pattern: Column, retries: Column, key: str
) -> Column:
    def replace_mention(mention: Column) -> Column:
        def build_surrogate(entity: Column) -> Column:
            surrogate = let(
                F.coalesce(retries[entity], F.lit(0)),
                lambda n: generate_surrogate(entity, n, key),
            )
            formatted = let(
                surrogate,
                lambda value: format_like_mention(mention, entity["kind"], value),
            )
            return F.struct(entity["kind"].alias("kind"), formatted.alias("text"))

        return let(parse_entity(mention), build_surrogate)

    def build_result(surrogates: Column) -> Column:
        replaced = interleave(F.split(text, pattern), surrogates["text"])
        new_text = F.when(F.size(surrogates) > 0, replaced).otherwise(text)
        return F.struct(new_text.alias("text"), surrogates.alias("surrogates"))

    mentions = F.coalesce(F.regexp_extract_all(text, pattern, 0), F.array())
    return let(F.transform(mentions, replace_mention), build_result)
