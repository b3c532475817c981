"""Tests for BPE encoding and decoding, with the ``tokenizers`` library as the reference."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.bpe.corpus import compile_lexicon, decode, encode, count_words
from reelstats.llm.bpe.lexicon import Lexicon, compile_transducer
from reelstats.llm.bpe.splitting import split_words
from reelstats.llm.bpe.vocabulary import load_vocabulary
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"ab'stdm1.! \n\t\x00\x1c\x85\xa0 　éß²٣語́😀\U00031350",
    *("re", "ve", "ll", "'S", " the", "<|endoftext|>", "<|endof", "text|>"),
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=8)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_lexicon(folder, entries):
    path = folder / "lexicon.arrow"
    path.write_bytes(compile_transducer(entries))
    return Lexicon(str(path))


@settings(max_examples=600)
@given(st.lists(text_strategy, max_size=4))
def test_split_and_merge_match_reference(vocabulary, tokenizer, batch):
    words, offsets = split_words(pa.array(batch, pa.string()), vocabulary.added_tokens)
    ids = vocabulary.merge(words)
    for text, start, end in zip(batch, offsets, offsets[1:]):
        assert ids[start:end].flatten().to_pylist() == encode_text(tokenizer, text)
        if "<|endoftext|>" not in text:
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(text)
            assert words[start:end].to_pylist() == [
                text[a:b].encode() for _, (a, b) in pre_tokens
            ]


@pytest.mark.parametrize("length", [63, 64, 65, 66, 5000])
@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "0123456789", "-=", "語本"])
def test_long_word_merges_match_reference(vocabulary, tokenizer, length, alphabet):
    word = "".join(random.Random(length).choices(alphabet, k=length))
    assert vocabulary.merge(pa.array([word.encode()])).to_pylist() == [
        encode_text(tokenizer, word)
    ]


word_strategy = st.text("abé", min_size=1, max_size=5).map(str.encode)


@given(
    st.dictionaries(word_strategy, st.lists(st.integers(0, 2), max_size=4)),
    st.lists(word_strategy),
)
def test_lexicon_lookup_finds_only_compiled_words(
    tmp_path_factory, entries, extra_words
):
    query_words = [*extra_words, *entries]
    lexicon = make_lexicon(tmp_path_factory.mktemp("lexicon"), entries)
    is_known, ids = lexicon.look_up(pa.array(query_words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_lexicon_shares_suffix_states(tmp_path):
    entries = {
        bytes([first_byte]) + b"ing": [first_byte, 1000] for first_byte in b"abcdefghij"
    }
    # The start state, one state after each of the four letters, and the final state.
    assert make_lexicon(tmp_path, entries).state_count == 6


def test_corpus_round_trips_with_any_lexicon(spark, vocabulary, tokenizer, tmp_path):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n))) for n in range(100)]
    rows += [
        (1, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, generate_random_text(rng, 100_000)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    expected = [
        (doc_id, pack_ids(encode_text(tokenizer, text)), text or "")
        for doc_id, text in rows
    ]
    small_lexicon = compile_lexicon(docs_df, vocabulary, str(tmp_path), max_words=50)
    assert Lexicon(small_lexicon).look_up(pa.array([b" w", b" never"]))[0].tolist() == [
        True,
        False,
    ]
    for lexicon in (
        None,
        small_lexicon,
        compile_lexicon(make_documents_df(spark, []), vocabulary),
    ):
        assert_same_rows(
            decode(encode(docs_df, vocabulary, lexicon), vocabulary), expected
        )
    assert (
        decode(
            encode(make_documents_df(spark, []), vocabulary, small_lexicon), vocabulary
        ).collect()
        == []
    )


def test_counts_all_words(at_scale, vocabulary):
    rows = [(n, f"a b {n % 7}") for n in range(700)]
    expected = Counter({b"a": 700, b" b": 700} | {b" %d" % n: 100 for n in range(7)})
    assert (
        dict(count_words(make_documents_df(at_scale, rows), vocabulary).collect())
        == expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    sequences = [rng.choices([*range(300), 50256, 60000], k=n % 9) for n in range(300)]
    rows = [(n, pack_ids(ids)) for n, ids in enumerate(sequences)] + [(-1, None)]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), vocabulary
    )
    expected = enumerate(
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    )
    assert_same_rows(decoded_df.select("doc_id", "text"), [*expected, (-1, "")])


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    unsupported_config = json.loads(tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tmp_path / "tokenizer.json"))
