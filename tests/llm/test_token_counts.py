import random

import pytest
import sentencepiece
import tokenizers

from sensorlens.llm import queries
from sensorlens.llm.encoders import load_encoder
from sensorlens.llm.queries import tokenizer_path
from sensorlens.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    "'re",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "ing",
    "é",
    "漢",
    "🙂",
    "12",
    "!",
    "<|endoftext|>",
    "<|",
]


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    reference_count = make_reference_token_counter("byte_bpe_50k.json")
    expected = [
        (doc_id, len(text.encode()), reference_count(text), reference_count(text) > 512)
        for doc_id, text in corpus
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=20 + 3 * seed))
        for seed in range(150)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_text(1, 5000),
                f"{generate_text(2, 400)}{' ' * 300}{generate_text(3, 400)}",
            ]
        )
    )
    rows += [rows[-2], (None, generate_text(4, 100)), (None, generate_text(5, 100))]
    reference_count = make_reference_token_counter(name)
    result = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_path(name),
        chunk_chars=101,
        overlap=80,
    )
    assert_same_rows(
        result.select("doc_id", "n_tokens"),
        [(doc_id, reference_count(text)) for doc_id, text in rows],
    )


def test_overlaps_widen_only_for_documents_that_fail_to_align(spark):
    regular_text = "word " * 4000
    rows = [
        (1, regular_text),
        (2, regular_text[:10_000] + "x" * 300 + regular_text[10_300:]),
        (3, "x" * 20_000),
    ]
    result = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_path("byte_bpe_50k.json"),
        chunk_chars=200,
        overlap=100,
    )
    reference_count = make_reference_token_counter("byte_bpe_50k.json")
    expected = [
        (doc_id, reference_count(text), n_chunks)
        for (doc_id, text), n_chunks in zip(rows, [100, 24, 1])
    ]
    assert_same_rows(result.select("doc_id", "n_tokens", "n_chunks"), expected)


def test_rank_based_counts_match_reference_tokenizer_across_unicode():
    encoder = load_encoder(tokenizer_path("byte_bpe_50k.json"))
    reference_count = make_reference_token_counter("byte_bpe_50k.json")
    characters = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0x3100, 0x32000, 11))
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 20):
        text = "".join(
            f"a{char}'s 1{char}\n\n{char} " for char in characters[start : start + 20]
        )
        assert encoder().count(text) == reference_count(text), ascii(text)
