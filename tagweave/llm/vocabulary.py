"""Read the vocabularies of pretrained tokenizers.

Files are read on the driver and their contents are broadcast, so executors need no local copy.
"""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE. Merges are applied only within each match.
BYTE_BPE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class ByteVocabulary:
    """The token IDs and pre-tokenization pattern of a byte-level BPE tokenizer."""

    ids: dict[bytes, int]
    pattern: str = BYTE_BPE_PATTERN

    @property
    def end_id(self) -> int:
        """The end-of-document token ID, one past the largest ID in the vocabulary."""
        return max(self.ids.values()) + 1

    def encoder(self) -> tiktoken.Encoding:
        """Build the tokenizer. It has no special tokens, so no text can encode to ``end_id``."""
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=self.pattern,
            mergeable_ranks=self.ids,
            special_tokens={},
        )


def read_byte_vocabulary(path: str | None = None) -> ByteVocabulary:
    """Read a ``.tiktoken`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give a path, or set TOKENIZER_DIR to a folder with {DEFAULT_FILE}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return ByteVocabulary(
        {base64.b64decode(piece): int(rank) for piece, rank in entries}
    )


def read_word_pieces(path: str | None = None) -> set[bytes]:
    """Read a vocabulary's pieces, with word-initial pieces marked by a leading space.

    Supports SentencePiece ``.model`` files and WordPiece ``.txt`` files (one piece per line, with
    continuation pieces prefixed by ``##``). Otherwise falls back to ``read_byte_vocabulary``.
    """
    if path and path.endswith(".model"):
        return _read_sentencepiece_model(path)
    if path and path.endswith(".txt"):
        lines = Path(path).read_bytes().split()
        return {
            line[2:] if line.startswith(b"##") and line[2:] else b" " + line
            for line in lines
        }
    return set(read_byte_vocabulary(path).ids)


def _read_sentencepiece_model(path: str) -> set[bytes]:
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.add(bytes.fromhex(piece[3:5]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.add(piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
    return pieces
