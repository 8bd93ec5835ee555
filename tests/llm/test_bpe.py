"""Tests comparing the BPE automaton with naive merging, and the Spark operator with the tokenizers library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.bpe import Vocabulary, decode, encode
from skyledger.llm.queries import bpe_automaton_round_trip
from skyledger.llm.tables import read_documents
from skyledger.llm.token_automaton import compile_automaton
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def apply_merges_in_order(symbols: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        output = []
        for symbol in symbols:
            output[-1:] = (
                [merged]
                if output[-1:] == [left] and symbol == right
                else [*output[-1:], symbol]
            )
        symbols = output
    return symbols


def test_automaton_matches_naive_bpe_on_random_merges():
    rng = random.Random(0)
    for _ in range(400):
        alphabet_size = rng.randint(1, 3)
        merges = [
            (rng.randrange(token), rng.randrange(token), token)
            for token in range(alphabet_size, 18)
        ]
        words = [
            rng.choices(range(alphabet_size), k=rng.randrange(30)) for _ in range(25)
        ]
        actual = compile_automaton(18, merges).encode(
            np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
        )
        assert actual.to_pylist() == [
            apply_merges_in_order(word, merges) for word in words
        ]


def test_rejects_merge_with_forward_token_reference():
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_automaton(4, [(3, 0, 2), (0, 1, 3)])


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encode_and_decode_match_tokenizers_library(spark, table, name):
    # Deliberately garbled synthetic text that covers every normalisation and pre-tokenization branch.
    rng = random.Random(1)
    parts = [
        *" \t\n\x1c\x85  ̧́'sdlaeΣİß1½!",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ]
    texts = [*EDGE_CASE_TEXTS, "a" * 5001, "ab" * 3000 + "!" * 999, "<|ENDOFTEXT|>"]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(9000)
        )
    ]
    texts += [
        " ".join(
            f"{chr(code)}a{chr(code)}'S{chr(code) * 2} {chr(code)}"
            for code in range(0x250)
        )
    ]
    path = f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(spark, path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded_df = decode(
        encode(table(list(enumerate(texts)), DOCUMENTS_SCHEMA), vocabulary), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected_ids)
    ]
    edge_case_df = decode(
        table([(None,), ([0, None, -5, 10**6, 1],)], "token_ids array<int>").coalesce(
            1
        ),
        vocabulary,
    )
    assert collect_sorted_rows(edge_case_df, "decoded") == [
        ("",),
        (tokenizer.decode([0, 1]),),
    ]


def test_round_trip_query_digests_match_tokenizers_library(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, corpus_dir), "doc_id", "text"
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = sha256(np.array(ids, "<u4")), sha256(
            tokenizer.decode(ids, skip_special_tokens=False).encode()
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_sorted_rows(bpe_automaton_round_trip(spark, corpus_dir)) == expected
