"""Made-up documents with the odd rows that every text operator must handle."""

from __future__ import annotations

import os

import pytest

from turnscribe.llm.chunked_bpe import RANKS_FILE, load_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print string, size long, key string"


@pytest.fixture(scope="session")
def encoding():
    return load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def document(doc_id, text, lang="en", source="web"):
    """The last three columns have names that operators use inside."""
    return doc_id, text, lang, source, len(text or ""), "p", 7, "k"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty values, white space only, a very long text, copies, and repeated rows and ids."""
    plain = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [
        document(1, plain), document(2, plain), document(2, plain), document(3, None), document(4, ""), document(5, " \t\n "),
        document(6, "word " * 60_000), document(None, "no id at all but some words to read here", None, None),
        document(None, None, None, None), document(7, "a", "en", None), document(8, "1234 5678 !!", "en", ""),
        document(9, "unbroken" * 20_000), document(10, "größe élan señor ñandú œuvre", "xx", "web"), document(10, "another text with the same id", "en"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
