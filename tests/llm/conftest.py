import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


# made-up texts with what is rare in real ones
ODD = [None, "", " ", "a", "\n\n \t x\r\n", "two  spaces   and more", "日本語のテキスト 中文", "é ê 👩‍👩‍👧 \x00 <s> <|endoftext|>",
       "he" * 3000, "word " * 9000, "don't I'll 12ab", "THE same text here", "the SAME text here", " " * 700 + "x", "ΣΑΣ\x1cb c"]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd texts under ids from 0, with columns named as the operators' own results."""
    rows = [(k, text, "en" if k % 2 else None, k, "x", True) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, length string, kept boolean")
