import pytest
from tokenizers import Tokenizer

from trialveil.llm.byte_level import default_tokenizer_path
from trialveil.session import settings


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
