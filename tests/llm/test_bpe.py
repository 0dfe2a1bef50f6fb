import hashlib
import json
import os
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfsift.llm.bpe import BpeTokenizer, CachingEncoder, decode, encode
from shelfsift.llm.queries import token_digests, load_word_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *"aaa bbbbbbb ..... ,!?:; ' 's 'LL 12 3.5 é É é ß ẞ × ÷ ÿ ª ΟΔΟΣ İ ǅ ﬁ 한 하 語 ع \U0001f600 < |".split(),
    *" \n\t\r\x0b\x1c\x00\u0085    　​́",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", " the", "  "),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_token_digests_match_reference_tokenizer(spark, corpus, library_tokenizer):
    def compute_expected_digests(row):
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = token_digests(spark, corpus)
    assert (
        "Exchange" not in get_executed_plan(actual)
        and get_executed_plan(actual).count("ArrowEvalPython") == 2
    )
    assert collect_sorted_tuples(actual) == sorted(
        map(compute_expected_digests, table(corpus, "documents"))
    )


def test_edge_case_rows_round_trip(spark):
    tokenizer = BpeTokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = [*EDGE_CASE_TEXTS, "long text " * 700_000, "twice", "twice"]
    docs = documents(spark, texts, ids=[None, *range(len(texts) - 2), len(texts) - 3])
    assert [
        row.decoded
        for row in decode(encode(docs, tokenizer), tokenizer)
        .select("decoded")
        .collect()
    ] == [text or "" for text in texts]
    assert decode(encode(docs.limit(0), tokenizer), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame([(None,), ([0, None, -4, 10**6, 1],)], "ids array<int>")
    assert [row.decoded for row in decode(df, load_word_tokenizer()).collect()] == [
        "",
        '! "',
    ]


@pytest.mark.parametrize(
    "part, option",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"use_regex": False})],
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option):
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8"
    ) as file:
        spec = json.load(file)
    (tmp_path / "changed.json").write_text(
        json.dumps(spec | {part: spec[part] | option})
    )
    with pytest.raises(ValueError):
        BpeTokenizer(tmp_path / "changed.json")


@pytest.mark.parametrize(
    "most_bytes, n_merged", [(10_000, [3, 1, 0, 0]), (10, [3, 3, 0, 2])]
)
def test_cached_words_are_not_reencoded_until_evicted(both, most_bytes, n_merged):
    tokenizer, reference = both
    encoder = CachingEncoder(tokenizer, most_bytes)
    texts = ["one two three", "one three four", "", "one four"]
    with patch.object(
        tokenizer, "segment_ids", wraps=tokenizer.segment_ids
    ) as segment_ids_spy:
        actual = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [len(call.args[0]) for call in segment_ids_spy.call_args_list] == n_merged
