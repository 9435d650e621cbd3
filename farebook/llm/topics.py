"""Approximate keyword-based topic classification, used for mixing corpora without topic labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.columns import let, text_or_empty

GENERAL = "general"

# Lowercase keywords for each topic, in English, German, French and Spanish.
TOPIC_KEYWORDS = {
    "commerce": "price shipping discount checkout preis versand prix livraison precio envío",
    "health": "patient symptoms diagnosis therapy therapie maladie symptômes paciente síntomas",
    "law": "license licensed copyright rights court lizenz gericht licence tribunal licencia",
    "science": "theorem experiment hypothesis molecule hypothese théorème hypothèse teorema",
    "software": "token function compiler server database datenbank logiciel serveur servidor",
    "sport": "tournament league championship turnier meisterschaft tournoi championnat torneo",
}


def with_topic(
    docs: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add the ``topic`` with the most distinct keyword matches in the full text.

    Ties go to the topic that sorts first. A text that is null or matches no keywords is labelled
    ``general``.
    """
    by_topic = {topic: F.split(F.lit(words), " ") for topic, words in keywords.items()}

    def select_topic(matches: Column) -> Column:
        ranking = [
            F.struct(
                (-F.size(F.array_intersect(matches, words))).alias("rank"),
                F.lit(topic).alias("name"),
            )
            for topic, words in by_topic.items()
        ]
        return F.when(
            F.size(matches) > 0, F.array_min(F.array(*ranking))["name"]
        ).otherwise(GENERAL)

    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[^\s.,;:!?()\"]+"), 0
    )
    matches = F.array_intersect(words, F.concat(*by_topic.values()))
    return docs.withColumn("topic", let(matches, select_topic))
