from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(sample_dir: str) -> str:
    """Directory of the 10,000-document dataset, which has enough labelled documents to measure accuracy."""
    return str(Path(sample_dir).with_name("sf0.1"))
