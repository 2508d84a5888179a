"""Production settings shared by the predefined jobs and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame

from framevec.errors import ConfigError
from framevec.llm.bpe import Vocabulary
from framevec.llm.mixing import Curriculum, assign_schedules_round_robin
from framevec.llm.urls import Rule

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Source weights at the start, middle and end of training, with means of 3, 1 and 2. The
# highest-weighted sources dominate early, and their weight decays as the others ramp up.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Keywords common in the URLs of gambling, adult, pharmacy, piracy and advertising sites.
BAD_URL_WORDS = """
    ads adserver adult bets betting casino cialis doubleclick escort gambling jackpot keygen payday
    pills poker porn slots spam viagra warez xxx
""".split()


def vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(Path(folder, VOCABULARY_FILE))


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 1.5 times the corpus size and at most two epochs."""
    return Curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULES), budget=1.5, max_epochs=2
    )
