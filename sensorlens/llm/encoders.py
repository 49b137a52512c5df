"""A common interface over public tokenizers for counting tokens and finding safe points to splice chunks.

A boundary is *stable* if no token can span it, regardless of the text before or after the chunk.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from sensorlens.llm.word_splitting import SPLIT_PATTERN
from sensorlens.operators.tensors import cache_per_task

# A chunk's token count, and the (character offset, number of preceding tokens) of each stable boundary.
EncodingResult = tuple[int, list[tuple[int, int]]]

# Splitting a text can change the tokenization of the word at the split and, as in "'r|e", of the adjacent word.
_UNSTABLE_WORDS = 2


class WordEncoder:
    """Encoder for a Hugging Face ``tokenizers`` file. Words are encoded independently, so word starts are stable."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = cache_per_task(
            lambda: tokenizers.Tokenizer.from_str(json.dumps(config))
        )
        self._ranked = cache_per_task(lambda: _to_tiktoken_encoding(config))

    def count(self, text: str) -> int:
        if self._ranked() and not any(token in text for token in self._added_tokens):
            return len(self._ranked().encode_ordinary(text))
        return len(self._tokenizer().encode(text, add_special_tokens=False))

    def encode_chunk(self, text: str) -> EncodingResult:
        encoding = self._tokenizer().encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        margin = max(map(len, self._added_tokens), default=0)
        boundaries = [
            (offsets[i][0], i)
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1]
            and margin <= offsets[i][0] <= len(text) - margin
        ]
        return len(word_ids), boundaries[_UNSTABLE_WORDS:-_UNSTABLE_WORDS]


class SentencePieceEncoder:
    """Encoder for a SentencePiece model. A boundary is stable if no piece contains the character bigram spanning it."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        self._joined_characters = {
            bigram for piece in pieces for bigram in pairwise(piece)
        }

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def encode_chunk(self, text: str) -> EncodingResult:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        ids = encoding["ids"]
        offsets = encoding["offsets"]
        text_pieces = [
            (
                None
                if self._processor.is_byte(token_id)
                or self._processor.is_unknown(token_id)
                else piece
            )
            for token_id, piece in zip(ids, encoding["pieces"])
        ]
        boundaries = [
            (offsets[i][0], i)
            for i, (prev_piece, piece) in enumerate(pairwise(text_pieces), start=1)
            if piece
            and (
                prev_piece is None
                or (prev_piece[-1], piece[0]) not in self._joined_characters
            )
        ]
        return len(ids), boundaries[_UNSTABLE_WORDS:-_UNSTABLE_WORDS]


Encoder = WordEncoder | SentencePieceEncoder


def load_encoder(path: str) -> Callable[[], Encoder]:
    """Return a getter that ships the tokenizer file's contents to the executors and builds the encoder once per task."""
    file = Path(path)
    encoder_cls = {".json": WordEncoder, ".model": SentencePieceEncoder}.get(
        file.suffix
    )
    if encoder_cls is None:
        raise ValueError(
            f"{path} is neither a .json file of tokenizers nor a SentencePiece .model"
        )
    return cache_per_task(partial(encoder_cls, file.read_bytes()))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer to a tiktoken encoding, or return None if it is unsupported.

    tiktoken produces the same tokens five times as fast but does not provide offsets.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not (is_plain_bpe and uses_byte_level_regex)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        return None
    # Byte-level vocabularies store printable bytes as is and map the rest to code points starting at 256.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    code_point_to_byte = dict(
        enumerate(
            (value for value in range(256) if chr(value) not in alphabet), start=256
        )
    )
    tokens = [
        *alphabet,
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    if len(ranks) < len(tokens) or not model["vocab"].keys() >= set(alphabet):
        return None
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
