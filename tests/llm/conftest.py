import struct

import pytest
from sentencepiece import SentencePieceProcessor

from gustline.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path

# Synthetic unigram vocabulary. Scores are exact in float32 and avoid accidental segmentation ties.
_UNIGRAM_PIECES = "▁ a b c ▁a ▁ab ab ba bc ca abc cab bca abab ▁▁ ▁▁c cc é".split()


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def unigram_path(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a unigram model protobuf by hand to avoid training a tokenizer, and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [
        encode_piece(text, -2 - pow(7, index + 3, 4_093) / 1_024, normal_type)
        for index, text in enumerate(_UNIGRAM_PIECES)
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    whitespace_preserving_normalizer = encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        b"".join(pieces) + unigram_with_byte_fallback + whitespace_preserving_normalizer
    )
    return str(path)


@pytest.fixture(scope="session")
def bpe(bpe_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=bpe_path)
