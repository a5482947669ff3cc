"""SentencePiece encoding and decoding without a shuffle.

The ``sentencepiece`` library loads the model and normalises texts. Each task splits its texts at word boundary
markers, sorts and segments the distinct words (see ``viterbi``), and reassembles the documents with Arrow.
"""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from playmeter.llm import words as W
from playmeter.llm.frames import get_column_type
from playmeter.llm.viterbi import WORD_BOUNDARY_MARKER, Segmenter, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Approximate amount of text per trie. Larger values reuse more work but need more memory.
TEXT_BYTES_PER_TRIE = 16 << 20
WORDS_PER_STEP = 20_000


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Token ids match those from the ``sentencepiece`` library, without BOS and EOS tokens.
    A null or empty text has no tokens. The round trip fails where the model itself is lossy: in
    normalisation, for unknown characters without byte fallback, and for U+2581, which becomes a space.
    Models with user-defined symbols are not supported.

    ``model_path`` is read on the driver. It defaults to ``DEFAULT_MODEL`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable.
    """
    model = _load_model(model_path)
    vocabulary = Vocabulary.of(model)
    decoder = _Decoder(model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for batch_group in _group_batches(W.slice_batches(batches)):
            text_batches = [batch["text"].fill_null("") for batch in batch_group]
            for batch, texts, ids in zip(
                batch_group,
                text_batches,
                _encode_batches(text_batches, model, segmenter),
                strict=True,
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(decoder.decode(ids), texts),
                    }
                )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, token_ids array<int>, n_tokens long, round_trip boolean"
    return docs.select("doc_id", "text").mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control tokens are skipped, null and out-of-vocabulary
    ids map to the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = _Decoder(_load_model(model_path))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slice_batches(batches, "token_ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["token_ids"])}
            )

    schema = f"doc_id {get_column_type(encoded, 'doc_id')}, text string"
    return encoded.select("doc_id", "token_ids").mapInArrow(decode_partition, schema)


def _load_model(model_path: str | None) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= TEXT_BYTES_PER_TRIE:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _encode_batches(
    text_batches: list[pa.Array], model: SentencePieceProcessor, segmenter: Segmenter
) -> Iterator[pa.ListArray]:
    """Yield the token ids for each batch of texts, using a single trie for the words of all batches."""
    word_batches = (
        _split_marked_words(
            [model.normalize(text).encode() for text in texts.to_pylist()]
        )
        for texts in text_batches
    )
    dict_encoded = [
        (words.dictionary_encode(), offsets) for words, offsets in word_batches
    ]
    all_words = pa.concat_arrays([words.dictionary for words, _ in dict_encoded])
    ranks = pc.rank(all_words, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    order = np.empty(ranks.max(initial=-1) + 1, np.int32)
    order[ranks] = np.arange(len(ranks), dtype=np.int32)
    chunks = (
        all_words.take(order[start : start + WORDS_PER_STEP])
        for start in range(0, len(order), WORDS_PER_STEP)
    )

    ids, word_offsets = array("i"), array("i", [0])
    for word_token_ids in segmenter.segment(
        word for chunk in chunks for word in chunk.to_numpy(False)
    ):
        ids.fromlist(word_token_ids)
        word_offsets.append(len(ids))
    ids_by_rank = W.to_list_array(np.asarray(ids), np.asarray(word_offsets))
    for words, offsets in dict_encoded:
        batch_ranks, ranks = np.split(ranks, [len(words.dictionary)])
        batch_token_ids, id_offsets = W.flatten_lists(
            ids_by_rank.take(batch_ranks[words.indices.to_numpy()])
        )
        yield W.to_list_array(batch_token_ids, id_offsets[offsets])


def _split_marked_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts before each run of word boundary markers, since no token crosses that point."""
    data = b"".join(texts)
    marker = WORD_BOUNDARY_MARKER.encode()
    raw = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero(raw == marker[0])
    marker_starts = candidates[
        (raw[candidates + 1] == marker[1]) & (raw[candidates + 2] == marker[2])
    ]
    text_offsets = W.sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[
        marker_starts[np.diff(marker_starts, prepend=-1 - len(marker)) > len(marker)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)


class _Decoder:
    def __init__(self, processor: SentencePieceProcessor):
        def token_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            is_special = processor.is_control(token_id) or processor.is_unknown(
                token_id
            )
            return (
                processor.decode([token_id])
                if is_special
                else piece.replace(WORD_BOUNDARY_MARKER, " ")
            ).encode()

        self._surfaces = pa.array(
            map(token_to_bytes, range(processor.get_piece_size())), pa.binary()
        )
        self._unknown_id = processor.unk_id()
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )

    def decode(self, token_id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = W.flatten_lists(token_id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        raw_texts = pc.binary_join(
            W.to_list_array(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        texts = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())
