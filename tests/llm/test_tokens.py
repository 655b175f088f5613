"""Token counts and encodings against the libraries that the vocabularies belong to."""

import base64

import tiktoken
from tokenizers import Tokenizer

from shoplake.llm import bpe_codec, jobs, token_count
from shoplake.llm.pretokens import SPLIT, pieces

TEXTS = [None, "", " ", "a", "aaaaaaaaa aaaa", "It's 12,345 o'clock!!  \n\n x\t", "héé 世界 🎉🎉🎉 x" * 30, " " * 500, "\x1c \x85 　z",
         "one<|endoftext|>two", "word " * 3000, "ab" * 3000]


def _frame(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS)] + [(1, "", None, None), (None, "a b", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_bytes string, token_ids int")


def test_counts_match_the_library(spark):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    got = token_count.count_tokens(_frame(spark), path, limit=900).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        n = len(known.encode(r["text"] or "", add_special_tokens=False).ids)
        assert (r["n_tokens"], r["over_limit"], r["n_bytes"]) == (n, n > 900, len((r["text"] or "").encode()))


def test_ids_match_the_library_and_decode_to_the_text(spark):
    path = jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    pattern = SPLIT.format(letters=r"\p{L}", numbers=r"\p{N}", spaces=r"\s")
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in bpe_codec.decode(bpe_codec.encode(_frame(spark), path), path).collect():
        assert r["token_ids"] == known.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_empty_tables(spark):
    empty = _frame(spark).limit(0)
    assert bpe_codec.encode(empty, jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_count.count_tokens(empty, jobs.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_pieces_cut_only_before_white_space():
    text = "ab  cd\n ef" * 40 + "x" * 99
    cut = list(pieces(text, 7))
    assert "".join(cut) == text and len(cut) > 20
    assert all(b[0].isspace() and not a[-1].isspace() for a, b in zip(cut, cut[1:]))

