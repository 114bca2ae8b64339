import base64
import os
from pathlib import Path

import pytest
import tiktoken
from pyspark import TaskContext

from coldspot.llm.bpe import SPLIT_PATTERN
from coldspot.llm.queries import VOCABULARY
from coldspot.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(VOCABULARY)


@pytest.fixture(scope="session")
def encoding():
    """Load the same vocabulary into tiktoken as an independent reference implementation."""
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def failing_first_attempts(spark, monkeypatch):
    """Simulate executor loss by failing each checkpoint task's first attempt after it processes its input."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint(df.mapInArrow(fail_first_attempt, df.schema)),
    )
