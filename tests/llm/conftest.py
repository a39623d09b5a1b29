"""Small corpora for the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest

from texts import ODD_TEXTS

# Python workers that Spark starts find the library here.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts at the edges, NULL columns, a repeated row and extra columns whose
    names the operators use themselves."""
    rows = [(i, text, None if i % 4 == 0 else "en", None if i % 5 == 0 else "web", None) for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[7])
    extra = "copy string, fp string, stratum string, score string, kept string, start string, __place string"
    clashing = ("x",) * 7
    return spark.createDataFrame([row + clashing for row in rows], f"{DOCUMENTS}, {extra}")


@pytest.fixture(scope="session")
def empty_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture()
def rng():
    return random.Random(5)
