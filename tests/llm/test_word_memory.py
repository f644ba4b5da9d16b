"""The encoder's memory of words stays small and never changes the ids."""

import os

from scigraph.llm.piece_codec import _WordEncoder

# Words made up for this test; "common" comes back in every text.
TEXTS = [f"common word{i} w{i * 7} common" for i in range(400)]


def test_little_memory_gives_the_same_ids_and_keeps_common_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        data = f.read()
    small, large = _WordEncoder(data, False, 40), _WordEncoder(data, False, 100_000)
    learned = []
    learn = small._learn
    small._learn = lambda words: (learned.extend(words), learn(words))
    for at in range(0, len(TEXTS), 4):
        assert small.encode(TEXTS[at:at + 4]) == large.encode(TEXTS[at:at + 4])
        assert len(small.known) + len(small.older) <= 40 + 2 * 9
    assert learned.count(" common") == 1
