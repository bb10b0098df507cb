"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

from tokenizers import Tokenizer

from grantline.llm.bpe import Encoder, digest_texts, encode_texts, word_vocabulary


def test_equals_the_library(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, vocabulary = random.Random(1), word_vocabulary()
    parts = [*"aab 'sStre,.!12\n\x1c\x85\u3000éÉßΣİ中\u0301", "<|endoftext|>", "aaaaaaa", "the ", "\U0001f600"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)] + ["ab " * 50_000, "a" * 5000]
    encoder = Encoder(vocabulary, remembered=500)
    for start in range(0, len(texts), 100):
        some = texts[start : start + 100]
        for ids, expected in zip(encoder.encode(some), library.encode_batch(some, add_special_tokens=False), strict=True):
            assert ids.tolist() == expected.ids
            assert vocabulary.decode(ids.tolist()) == library.decode(expected.ids, skip_special_tokens=False)
    docs = documents([None, "", "The end"])
    assert [len(r.ids) for r in encode_texts(docs, vocabulary).orderBy("doc_id").collect()] == [0, 0, 2]
    assert digest_texts(docs, vocabulary).orderBy("doc_id").first().ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert encode_texts(documents([]), vocabulary).count() == 0
