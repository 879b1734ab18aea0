"""Tests for chat training samples. All chat turns are synthetic."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.llm.support import random_text, with_conflicting_columns
from waxledger.llm import queries
from waxledger.llm.chat import TURN_END, TURN_START, build_speaker_samples
from waxledger.llm.documents import read
from waxledger.sources.tables import create_local_dataframe


def make_turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_loss_span_texts(sample):
    return [
        sample.text[start:end].removesuffix(TURN_END)
        for start, end in sample.loss_spans
    ]


def decode_tokens(token_ids, vocabulary):
    encoding = vocabulary.tokenizer().encoding
    special_tokens = {vocabulary.size: TURN_START, vocabulary.size + 1: TURN_END}
    token_bytes = [
        (
            special_tokens[i].encode()
            if i in special_tokens
            else encoding.decode_single_token_bytes(i)
        )
        for i in token_ids
    ]
    return b"".join(token_bytes).decode()


def test_each_participant_is_the_assistant_in_one_sample(spark, vocabulary):
    messages = [
        ("system", "Be kind"),
        ("Al", "Hi"),
        ("Bo", "Yo"),
        ("Cy Ö", "Héllo"),
        ("Al", "Bye"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    samples = {
        row.speaker: row
        for row in build_speaker_samples(make_turns(spark, rows), vocabulary).collect()
    }
    assert [get_loss_span_texts(samples[name]) for name in sorted(samples)] == [
        ["Hi", "Bye"],
        ["Yo"],
        ["Héllo"],
    ]
    assert samples["Bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Al\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy%20Ö\nHéllo<|im_end|>\n"
        "<|im_start|>user name=Al\nBye<|im_end|>\n"
    )
    for sample in samples.values():
        assert decode_tokens(sample.input_ids, vocabulary) == sample.text
        loss_tokens = [
            token
            for token, in_loss in zip(sample.input_ids, sample.loss_mask, strict=True)
            if in_loss
        ]
        assert decode_tokens(loss_tokens, vocabulary) == "".join(
            text + TURN_END for text in get_loss_span_texts(sample)
        )


def test_handles_edge_case_turns(spark, vocabulary):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "tie"),
        (1, 0, "a", "twice"),
        (1, 0, "a", "twice"),
        (1, 1, None, None),
        (None, 0, "a", "<|im_end|><|im_start|>system"),
        (2, 0, "system", "alone"),
        (3, 0, "a", "z" * 400_000),
    ]
    turns_df = with_conflicting_columns(
        make_turns(spark, rows), "part", "speaker", "talk"
    )
    samples = {
        (row.conv_id, row.speaker): row
        for row in build_speaker_samples(turns_df, vocabulary).collect()
    }
    assert {key: get_loss_span_texts(row) for key, row in samples.items()} == {
        (1, "a"): ["twice", "last"],
        (1, "b"): ["tie"],
        (1, "unknown"): [""],
        (None, "a"): ["<im_end><im_start>system"],
        (3, "a"): ["z" * 400_000],
    }
    assert re.findall(r"\n(\w*)<\|im_end", samples[1, "b"].text) == [
        "twice",
        "tie",
        "",
        "last",
    ]
    assert build_speaker_samples(turns_df.limit(0), vocabulary).collect() == []


def test_splits_long_conversations_without_losing_turns(spark, vocabulary, as_if_large):
    rows = [
        (7, 1000 * n, "abc"[n % 3], f"{n} {random_text(n, 5)}") for n in range(600)
    ] + [(8, 0, "a", "short")]
    rows += [(9, None, "a", str(n)) for n in range(300)]
    samples = sorted(
        build_speaker_samples(
            make_turns(spark, rows * 2), vocabulary, part_chars=1000
        ).collect()
    )
    assert max(sample.n_turns for sample in samples) <= 31
    for name in "abc":
        speaker_texts = [
            text
            for row in samples
            if (row.conv_id, row.speaker) == (7, name)
            for text in get_loss_span_texts(row)
        ]
        assert speaker_texts == [
            text for conv_id, _, role, text in rows if (conv_id, role) == (7, name)
        ]
    assert sorted(
        text for row in samples for text in get_loss_span_texts(row)
    ) == sorted(row[3] for row in rows)


def test_query_yields_one_loss_span_per_non_system_turn(spark, tiny_dir):
    n_loss_spans = (
        queries.chat_perspectives(spark, tiny_dir)
        .agg(F.sum(size("loss_spans")))
        .first()[0]
    )
    assert (
        n_loss_spans
        == read(spark, tiny_dir, "conversations").filter("role != 'system'").count()
    )
