"""Corpus configuration, kept separate from the operator implementations."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, lit, when

from fundgauge.llm.link_graph import ALLOW, BLOCK
from fundgauge.llm.mixing import MixtureLevel

# File names in the tokenizer directory, and the end-of-document token id used in exports.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

NUM_SHARDS = 40

# Placeholder key for trial runs. Anyone who knows the key can test guesses of the original values.
TRIAL_KEY = "for trial runs only"

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Sources in each curated domain. All other sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "books": 0.25, "news": 0.2, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: weighted domains, weighted languages, then uniform sources."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
