"""No pattern of replaced words hides a benchmark text."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyworks.llm import decontamination
from tallyworks.llm.words import all_words


def test_every_stretch_that_is_a_match_holds_a_seed():
    # Most equal words that a stretch without a seed can have, by its last words (1 is equal). A stretch of 26 words
    # or more can be halved, and one half is as equal as the whole, so 25 words are enough.
    masks, least = [int(mask, 2) for mask in decontamination.MASKS], decontamination.STRETCH_WORDS
    ends = {0: 0}
    for length in range(1, 2 * least):
        longer: dict[int, int] = {}
        for end, equal in ends.items():
            for same in (0, 1):
                bits = (end << 1 | same) & 0x1FFF
                if not any(bits & mask == mask for mask in masks):
                    longer[bits] = max(longer.get(bits, 0), equal + same)
        ends = longer
        assert length < least or 100 * max(ends.values()) < decontamination.EQUAL_PERCENT * length


def test_short_items_are_found_whichever_words_are_replaced():
    for size, most in ((10, 2), (12, 3), (15, 3), (20, 5)):
        item = [f"q{i}" for i in range(size)]
        patterns = [set(places) for places in combinations(range(1, size - 1), most)]
        texts = [" ".join("other" if i in places else word for i, word in enumerate(item)) for places in patterns]
        held = decontamination.Benchmark([7], [" ".join(item)])
        got = held.matches(all_words(pa.array(texts), lower=True))
        assert sorted(got) == [(i, 7, 0, size, size - most) for i in range(len(texts))]


def test_long_texts_with_every_fourth_word_replaced_are_found():
    item = [f"q{i}" for i in range(400)]
    held = decontamination.Benchmark([7], [" ".join(item)])
    for step in (4, 5):
        text = " ".join(word if np.mod(i, step) else "other" for i, word in enumerate(item))
        assert len(held.matches(all_words(pa.array([text]), lower=True))) == 1
