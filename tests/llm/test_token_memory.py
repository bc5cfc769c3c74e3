"""What a text encoder remembers between texts takes bounded memory."""

import os
import tracemalloc

from ledgermatch.llm.bpe import TextEncoder


def test_many_distinct_words_take_bounded_memory():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    try:
        # Made-up words, all distinct.
        for start in range(0, 240_000, 20_000):
            text = " ".join(f"n{number}" for number in range(start, start + 20_000))
            (count, ids), = encoder.encode([text])
            assert count == len(ids.split(" "))
        del text, ids
        assert tracemalloc.get_traced_memory()[0] < 45e6
    finally:
        tracemalloc.stop()
