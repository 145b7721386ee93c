"""Model fixtures shared across test modules."""

import pytest

from frostline.llm.pii.detector import fit_detector
from frostline.llm.pii.examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))
