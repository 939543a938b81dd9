"""Vectorized byte-level BPE over a block of texts, using contiguous rank arrays.

Each distinct word in the block is a row of tokens, with a parallel row of merge ranks for its adjacent token pairs.
Each step finds the lowest rank, merges that pair and updates the two neighbouring ranks. Words with the same token
count are processed as one batch, and then join the batch of words with one token fewer.
"""

import heapq
import json
import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from lakestar.llm.blocks import to_binary_array, flatten_bytes, sizes_to_offsets

NO_MERGE = np.iinfo(np.int32).max

# Scanning is quadratic in word length, so the rare words above this limit use a heap of ranks instead.
MAX_SHORT_WORD_BYTES = 96

LETTER, NUMBER, SPACE, OTHER = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Vocabulary(NamedTuple):
    """Token bytes by id, and the merge table: sorted id ``pairs``, their ``ranks``, and the merged id for each rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse a plain byte-level BPE tokenizer in the ``tokenizers`` JSON format. Other tokenizer types are rejected."""
    config = json.loads(tokenizer_json)
    _check_supported(config)
    ids = config["model"]["vocab"]
    # Printable bytes map to their own code point. The rest map, in order, to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(value): value for value in printable}
    char_to_byte |= {
        chr(256 + i): value
        for i, value in enumerate(sorted(set(range(256)) - set(printable)))
    }
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token.encode() not in special_ids
    }
    tokens |= {token_id: content for content, token_id in special_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        byte_ids=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
        ranks=np.append(np.argsort(pairs), NO_MERGE).astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as token ids. Nulls are treated as empty, and special tokens in the text map to their ids."""
    data, offsets = flatten_bytes(texts)
    word_offsets = _split_into_words(
        data, offsets, _find_special_token_spans(data, offsets, vocabulary)
    )
    words = to_binary_array(data, word_offsets).dictionary_encode()
    encoded = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    data, token_offsets = flatten_bytes(vocabulary.tokens.take(valid_ids))
    texts = to_binary_array(
        data,
        token_offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or word markers is supported"
        )


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    content = data.tobytes()
    found_tokens = sorted(
        (token for token in vocabulary.special_ids if token in content),
        key=len,
        reverse=True,
    )
    if not found_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
    return [
        match.span()
        for start, stop in pairwise(offsets)
        for match in pattern.finditer(content, start, stop)
    ]


def _split_into_words(
    data: np.ndarray, offsets: np.ndarray, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Pre-tokenize the texts and return the word offsets. Merges never cross a word boundary.

    A word is a special token, an English contraction, or a run of one character class. If more text follows a
    whitespace run, the run's last character is split off; if that character is a space, it starts the next word.
    """
    classes = _classify_bytes(data)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = True
    is_hard_boundary[np.array(special_spans, np.int64)] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    after_space = (
        np.flatnonzero(
            (classes[:-1] == SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_boundary[last_space] = True
    is_boundary[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for pos, letter in enumerate(contraction[1:], 1):
            match_starts = match_starts[~is_hard_boundary[match_starts + pos]]
            match_starts = match_starts[data[match_starts + pos] == letter]
        is_boundary[match_starts + 1] = False
        is_boundary[match_starts + len(contraction)] = True
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _classify_code_points(np.arange(128)).take(data, mode="clip")
    non_ascii_idx = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    utf8_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii_idx] = np.repeat(
        _classify_code_points(unique_code_points)[inverse], utf8_widths
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    classes = [
        next(
            (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + char)) == 1
            ),
            SPACE,
        )
        for char in map(chr, code_points)
    ]
    return np.array(classes, np.uint8)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    # Each word's token ids are written at the start of its byte range. Unused positions stay negative.
    byte_ids = vocabulary.byte_ids[data]
    ids = np.full(len(data), -1, np.int32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    for token, token_id in vocabulary.special_ids.items():
        if (word_idx := words.index(token).as_py()) >= 0:
            ids[starts[word_idx]], sizes[word_idx] = token_id, 0
    is_long = sizes > MAX_SHORT_WORD_BYTES
    _merge_short_words(byte_ids, starts[~is_long], sizes[~is_long], vocabulary, ids)
    if is_long.any():
        merge_ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist()))
        for start, size in zip(starts[is_long], sizes[is_long]):
            merged = _merge_long_word(
                byte_ids[start : start + size].tolist(),
                merge_ranks,
                vocabulary.merged_ids,
            )
            ids[start : start + len(merged)] = merged
    return pa.ListArray.from_arrays(
        sizes_to_offsets(ids >= 0)[offsets].astype(np.int32), ids[ids >= 0]
    )


def _merge_short_words(
    byte_ids: np.ndarray,
    word_starts: np.ndarray,
    sizes: np.ndarray,
    vocabulary: Vocabulary,
    out: np.ndarray,
) -> None:
    """Apply BPE merges to words in batches of equal token count, writing the token ids to ``out``.

    ``ranks[w, i]`` is the merge rank of ``tokens[w, i]`` and the next token. The last column is always ``NO_MERGE``.
    """
    max_width = sizes.max(initial=0)
    starts, tokens, ranks = (
        word_starts[:0],
        np.empty((0, max_width), np.int32),
        np.empty((0, max_width), np.int32),
    )
    for width in range(max_width, 0, -1):
        new_starts = word_starts[sizes == width]
        new_tokens = byte_ids[new_starts[:, None] + np.arange(width)]
        new_ranks = np.full_like(new_tokens, NO_MERGE)
        new_ranks[:, :-1] = _get_merge_ranks(
            new_tokens[:, :-1], new_tokens[:, 1:], vocabulary
        )
        starts, tokens, ranks = (
            np.append(starts, new_starts),
            np.vstack([tokens, new_tokens]),
            np.vstack([ranks, new_ranks]),
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == NO_MERGE
        out[starts[done, None] + np.arange(width)] = tokens[done]

        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
        starts, merge_pos, merged_ids = (
            starts[~done],
            merge_pos[~done],
            vocabulary.merged_ids[min_ranks[~done]],
        )
        tokens, ranks = (
            values[keep_mask].reshape(len(starts), width - 1)
            for values in (tokens, ranks)
        )
        tokens[np.arange(len(merge_pos)), merge_pos] = merged_ids
        for boundary in (merge_pos - 1, merge_pos):
            word_idx = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            pos = boundary[word_idx]
            ranks[word_idx, pos] = _get_merge_ranks(
                tokens[word_idx, pos], tokens[word_idx, pos + 1], vocabulary
            )


def _get_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    pairs = pa.array((left.astype(np.int64) << 32 | right).ravel()).dictionary_encode()
    unique_pairs = pairs.dictionary.to_numpy()
    pair_idx = np.searchsorted(vocabulary.pairs, unique_pairs)
    ranks = np.where(
        vocabulary.pairs[pair_idx] == unique_pairs, vocabulary.ranks[pair_idx], NO_MERGE
    )
    return ranks[pairs.indices.to_numpy()].reshape(left.shape)


def _merge_long_word(
    tokens: list[int], merge_ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    """Apply BPE merges in the same order as ``_merge_short_words``, using a heap and a linked list.

    Deleted tokens and the end of the word are marked with -1.
    """
    tokens = [*tokens, -1]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = [*range(1, len(tokens)), -1]

    def get_rank(pos: int) -> int:
        return merge_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], NO_MERGE)

    heap = sorted((get_rank(pos), pos) for pos in range(len(tokens)))
    while heap[0][0] != NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if rank == get_rank(pos):
            deleted_pos = next_pos[pos]
            tokens[pos], tokens[deleted_pos] = int(merged_ids[rank]), -1
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for neighbour in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_rank(neighbour), neighbour))
    return [token for token in tokens if token >= 0]
