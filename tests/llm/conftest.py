import os
from pathlib import Path

import pytest

from casewise.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def medium_sample(sample) -> str:
    return str(Path(sample).with_name("sf0.01"))


@pytest.fixture(scope="session")
def large_sample(sample) -> str:
    """Path to sample tables with enough labels and vectors to evaluate trained models."""
    return str(Path(sample).with_name("sf0.1"))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
