"""Adapters for pretrained tokenizers that return the character span of each token."""

import base64
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

from panelbook.llm.blocks import Block, prefix_sums

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern of the public byte-level BPE vocabularies. Long whitespace runs are
# consumed in chunks, which matches the same text without exhausting the regex engine's stack.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

# Per token in a block: text index, and start and exclusive end code point offsets within that text.
TokenSpans = tuple[np.ndarray, np.ndarray, np.ndarray]
Encoder = Callable[[Block], TokenSpans]


def _create_tiktoken_encoder(content: bytes) -> Encoder:
    import tiktoken

    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(block: Block) -> TokenSpans:
        texts = block.texts.to_pylist()
        token_ids = [
            encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        text_indices = np.repeat(np.arange(len(block)), list(map(len, token_ids)))
        # Tokens cover every byte of the block except the newline after each text.
        offsets = prefix_sums(token_byte_lengths[np.concatenate(token_ids)])
        return text_indices, *block.code_points(
            offsets[:-1] + text_indices, offsets[1:] + text_indices
        )

    return encode


def _offsets_to_spans(offsets: Iterable[list[tuple[int, int]]]) -> TokenSpans:
    spans = [np.array(pairs, np.int64).reshape(-1, 2) for pairs in offsets]
    starts, ends = np.concatenate(spans).T
    # A token that encodes only part of a character is reported as an empty span before it.
    ends = np.maximum(ends, starts + 1)
    return np.repeat(np.arange(len(spans)), list(map(len, spans))), starts, ends


def _create_huggingface_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda block: _offsets_to_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets
        for text in block.texts.to_pylist()
    )


def _create_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda block: _offsets_to_spans(
        processor.encode(text, out_type="offset_mapping")["offsets"]
        for text in block.texts.to_pylist()
    )


# Keyed by file suffix. Each factory imports its library lazily, so only one needs to be installed.
_ENCODER_FACTORIES = {
    ".tiktoken": _create_tiktoken_encoder,
    ".json": _create_huggingface_encoder,
    ".model": _create_sentencepiece_encoder,
}


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """Return a tokenizer file's suffix and content. Relative paths resolve from ``TOKENIZER_DIR``."""
    file_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if file_path.suffix not in _ENCODER_FACTORIES:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(_ENCODER_FACTORIES)}."
        )
    return file_path.suffix, file_path.read_bytes()


def create_span_encoder(suffix: str, content: bytes) -> Encoder:
    """Create a full-text encoder that adds no special tokens and treats any in the input as text."""
    return _ENCODER_FACTORIES[suffix](content)
