from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from doclake.llm.pieces import default_tokenizer_path
from doclake.storage import files, scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_documents


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def texts(data_root) -> dict[int, str | None]:
    """Return the sample texts keyed by document ID, plus edge cases under negative IDs."""
    sample_texts = {
        row["doc_id"]: row["text"] for row in read_sample_documents(data_root)
    }
    return dict(enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS))) | sample_texts


@pytest.fixture(scope="session")
def corpus_dir(
    spark: SparkSession, texts: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write ``texts`` as a documents table and return the data directory that contains it."""
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, texts.items()).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture
def scratch_bytes(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[], int]:
    """Return a function that reports the current disk usage of this test's intermediate tables."""
    scratch_dir = str(tmp_path_factory.mktemp("scratch"))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
    return lambda: files.size(spark, scratch_dir)
