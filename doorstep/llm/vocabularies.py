"""Public tokeniser vocabularies, read on the driver and loaded on executors."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

DEFAULT_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Pre-tokenisation regex that byte-level BPE uses to split text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokeniser:
    encode_words: Callable[[list[str]], list[list[int]]]
    is_fallback: (
        np.ndarray
    )  # per token id, whether it is a byte-fallback or unknown token

    def tokens_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with a leading space; return flattened token ids and per-word counts."""
        encoded = self.encode_words(words)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.int32, counts.sum()), counts


@dataclass(frozen=True)
class Vocabulary:
    """The content of a SentencePiece ``.model`` file or of a ``.tiktoken`` rank file."""

    file_name: str
    content: bytes

    @property
    def name(self) -> str:
        return Path(self.file_name).stem

    def open(self) -> Tokeniser:
        return _LOADERS_BY_EXTENSION[Path(self.file_name).suffix](self.content)


def read_vocabularies(
    folder: str | None = None, files: Sequence[str] = DEFAULT_FILES
) -> list[Vocabulary]:
    """Read vocabulary files from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if unsupported := [
        name for name in files if Path(name).suffix not in _LOADERS_BY_EXTENSION
    ]:
        raise ValueError(
            f"{unsupported} must end in one of {list(_LOADERS_BY_EXTENSION)}"
        )
    folder = folder or os.environ["TOKENIZER_DIR"]
    return [Vocabulary(name, Path(folder, name).read_bytes()) for name in files]


def _load_sentencepiece(content: bytes) -> Tokeniser:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    token_ids = list(range(model.vocab_size()))
    is_fallback = np.logical_or(model.is_byte(token_ids), model.is_unknown(token_ids))
    return Tokeniser(
        lambda words: model.encode(words, num_threads=1) if words else [], is_fallback
    )


def _load_tiktoken(content: bytes) -> Tokeniser:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(model.n_vocab, dtype=bool)
    is_fallback[list(ranks.values())] = [
        t.decode(errors="ignore").encode() != t for t in ranks
    ]
    return Tokeniser(
        lambda words: [model.encode_ordinary(" " + w) for w in words], is_fallback
    )


_LOADERS_BY_EXTENSION = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
