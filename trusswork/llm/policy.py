"""Shared configuration for the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.llm.mixing import WILDCARD, MixtureConfig
from trusswork.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# The license report includes counts and positions for exact matches of these notices.
CORE_LICENSE_NAMES = ("mit license", "apache license", "general public license")

# Curated sources by domain. All other sources, including unknown ones, default to the web domain.
CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "encyclopedia": ("src16", "src17", "src18", "src19"),
}

# The token budget equals the corpus size, with curated sources and lower-resource languages upsampled.
# Sources within a language are weighted equally so that no large source dominates.
TRAINING_MIX = MixtureConfig(
    weights={
        ("web",): 50,
        ("books",): 25,
        ("encyclopedia",): 25,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 17,
        (WILDCARD, "fr"): 17,
        (WILDCARD, "es"): 16,
    },
    max_epochs=3,
    seed=1,
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``domain`` column, derived from ``source``."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return docs.withColumn("domain", F.coalesce(*cases, F.lit("web")))
