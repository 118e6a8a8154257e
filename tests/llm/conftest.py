"""Fixtures for reference tokenization and for capturing the physical plans of writes."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from cardsift.llm import bpe


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every ``DataFrameWriter.parquet`` call in the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
