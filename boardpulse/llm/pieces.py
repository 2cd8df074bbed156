"""SentencePiece encoding and decoding for DataFrames, with token ids that match the sentencepiece library."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.piece_model import NO_MERGE, SPACE_MARK, PieceModel
from boardpulse.llm.text import chunk_bounds, iter_text_chunks, sanitize_text
from boardpulse.primitives.tasks import Batches, map_batches

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2 << 20
# Extra spaces, a ligature, a full-width letter and a control character: any normalisation would change one of them.
_NORMALIZATION_TEST_TEXT = " a  \ufb01\uff21\t "


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def load_model(path: str) -> PieceModel:
    """Load a BPE ``.model`` file into lookup tables.

    The tables are serialized with the tasks, so executors don't need the file. Models that normalise text,
    lack byte fallback or have pieces spanning word boundaries are rejected.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab_size = processor.get_piece_size()
    is_special = [
        processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        for i in range(vocab_size)
    ]
    vocab = {
        processor.id_to_piece(i).replace(SPACE_MARK, " "): i
        for i in range(vocab_size)
        if not is_special[i]
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    _validate_bpe_model(processor, vocab, byte_ids)

    codepoint_to_id = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
    symbol_lookup = np.full(max(codepoint_to_id) + 2, -1, np.int32)
    symbol_lookup[list(codepoint_to_id)] = list(codepoint_to_id.values())
    merges = {
        vocab[piece[:split]] * vocab_size + vocab[piece[split:]]: i
        for piece, i in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    merged_ids = np.array(list(merges.values()), np.int32)
    piece_ranks = np.unique(
        [-processor.get_score(i) for i in range(vocab_size)], return_inverse=True
    )[1]

    surfaces = {i: piece.encode() for piece, i in vocab.items()} | {
        i: bytes([byte]) for byte, i in enumerate(byte_ids)
    }
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    piece_bytes = [surfaces.get(i, b"") for i in range(vocab_size)]
    return PieceModel(
        symbol_of=symbol_lookup,
        byte_ids=np.array(byte_ids, np.int32),
        pairable=np.isin(np.arange(vocab_size), np.divmod(list(merges), vocab_size)),
        pairs=pd.Index(list(merges)),
        ranks=np.append(piece_ranks[merged_ids], NO_MERGE),
        merged=np.append(merged_ids, np.int32(-1)),
        surfaces=pa.array(
            piece_bytes + [surface[1:] for surface in piece_bytes], pa.binary()
        ),
        opens_with_space=np.array(
            [
                not is_special[i] and piece_bytes[i].startswith(b" ")
                for i in range(vocab_size)
            ]
        ),
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
        unknown_id=processor.unk_id(),
    )


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning its ``doc_id``, token ``ids`` and token count ``n_tokens``.

    With ``round_trip``, the ids are also ``decoded`` in the same pass, and ``lossless`` indicates whether the
    result matches the text. Null text is treated as empty and yields only the requested BOS and EOS ids. Rows are
    processed independently, so duplicate rows and null ids are preserved, and empty input returns no rows.
    Equally ranked merges are applied leftmost first. Texts and words may have any length, and other columns
    are ignored regardless of name.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))

    def encode_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = model.encode(chunk["text"], add_bos, add_eos)
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if round_trip:
                decoded = model.decode(ids)
                columns |= {
                    "decoded": decoded,
                    "lossless": pc.equal(decoded, chunk["text"]),
                }
            yield pa.record_batch(columns)

    schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>, n_tokens long"
    return map_batches(
        texts,
        encode_batches,
        f"{schema}, decoded string, lossless boolean" if round_trip else schema,
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null and out-of-range ids decode as the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    sequences = encoded.select("doc_id", F.coalesce("ids", F.array()).alias("ids"))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, length in chunk_bounds(batch["ids"].value_lengths().to_numpy()):
                chunk = batch.slice(start, length)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    return map_batches(
        sequences, decode_batches, f"doc_id {sequences.dtypes[0][1]}, text string"
    )


def _validate_bpe_model(
    processor: sentencepiece.SentencePieceProcessor,
    vocab: dict[str, int],
    byte_ids: list[int],
) -> None:
    checks = {
        "normalises text": processor.normalize(_NORMALIZATION_TEST_TEXT)
        != f" {_NORMALIZATION_TEST_TEXT}".replace(" ", SPACE_MARK),
        "has no byte fallback": not all(map(processor.is_byte, byte_ids)),
        "has pieces across words": any(" " in piece.lstrip(" ") for piece in vocab),
        "has pieces with unknown characters": not set("".join(vocab)) <= vocab.keys(),
        "has unused pieces": any(map(processor.is_unused, vocab.values())),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")
