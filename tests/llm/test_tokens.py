"""Token counts and the codec against the tokenizer library."""

import hashlib
import random

from tokenizers import Tokenizer

from mobiflow.llm import bpe_codec, token_counts
from mobiflow.llm.lexicon import Lexicon, compile_lexicon


def _texts(spark, odd):
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "a", "B1", "'s", "é", "\u0301", "\u00a0", "<|endoftext|>", "!", "\t", "Σ", "\x1c", "the"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 14)))) for i in range(100, 900)]
    return odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


def test_counts_equal_the_library(spark, odd, definitions):
    documents, definition = _texts(spark, odd), definitions("byte_bpe_50k.json")
    library, texts = Tokenizer.from_str(definition), {r.doc_id: r.text or "" for r in documents.collect()}
    for r in token_counts.count_tokens(documents, definition).collect():
        text = texts[r.doc_id]
        n = len(library.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512), repr(text[:80])


def test_codec_equals_the_library(spark, odd, no_documents, definitions):
    documents, definition = _texts(spark, odd), definitions("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(definition), {r.doc_id: r.text or "" for r in documents.collect()}
    digests = {r.doc_id: r for r in bpe_codec.codec_digests(documents, definition).collect()}
    for r in bpe_codec.encode_documents(documents, definition).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), repr(texts[r.doc_id][:80])
        found = digests[r.doc_id]
        assert found.n_tokens == len(ids)
        assert found.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert bpe_codec.encode_documents(no_documents, definition).count() == 0


def test_codec_cuts_every_character_as_the_library_does(definitions):
    library = token_counts.plain_tokenizer(definitions("word_bpe_49k.json"))
    codec = bpe_codec.WordCodec(library, Lexicon(compile_lexicon({})))
    for character in map(chr, range(0x2100)):
        text = f"a{character}b {character}{character}1{character}'s"
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.text(text) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)), repr(text)


def test_lexicon_gives_back_its_words():
    draw = random.Random(1)
    words = {"".join(draw.choices("abcé", k=draw.randint(0, 7))): draw.choices(range(9), k=draw.randint(0, 3)) for _ in range(2000)}
    lexicon = Lexicon(compile_lexicon(words))
    assert all(lexicon.get(word) == ids for word, ids in words.items())
    others = ("".join(draw.choices("abcdé", k=draw.randint(0, 9))) for _ in range(3000))
    assert all(lexicon.get(word) is None for word in others if word not in words)
    assert Lexicon(compile_lexicon({})).get("a") is None


def test_lexicon_shares_suffixes():
    shared = Lexicon(compile_lexicon({"walking": [1], "talking": [2], "asking": [3]}))
    # One state each for the start, "w" or "t", and "a" as in "asking"; then "a", "l" or "s", "k", "i", "n", "g".
    assert len(shared.finals) == 9
