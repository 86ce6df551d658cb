import pytest
from tokenizers import Tokenizer

from shelfmill.llm.tokenizing import default_tokenizer_file
from tests.support import settings


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token ids by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def few_tasks(spark):
    """Configure just enough tasks, and Arrow batches per task, to exercise partition and batch boundaries."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield
