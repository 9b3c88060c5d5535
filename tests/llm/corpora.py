"""Synthetic texts for testing the corpus operators."""

from __future__ import annotations

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["an", "ber", "ci", "dö", "el", "fa", "go", "hu", "in", "ja", "é", "ko"]
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def create_documents_df(spark, texts):
    """Create a documents DataFrame with IDs starting at 0, in at most three partitions."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(3)
