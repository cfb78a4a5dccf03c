"""Deobfuscate text with a noisy-channel model.

Obfuscations such as "1d10t", "i d i o t" or "idiooot" are modelled as the output of a channel that substitutes
look-alikes for letters, inserts separators and repeats letters. Each observed character has a few candidate
readings, each with a cost, so a text forms a lattice in which any space may have been inserted. Viterbi decoding
finds the path with the lowest combined cost under the channel and a character language model of the corpus.

Most letters have only one reading, so the lattice advances in *steps*: an ambiguous character or a word break,
plus all the unambiguous letters that follow it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    TokenisedTexts,
    chunk_slices,
    distinct,
    rebatch_arrays,
    lengths_to_offsets,
    configure_arrow_batch_size,
    concat_ranges,
    run_start_mask,
    runs,
    mix64,
    make_text_udf,
)
from barhouse.llm.columns import text_or_empty

# Maps digits, symbols and Cyrillic homoglyphs to the letters they may represent.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l"},
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "ѕ": "s",
        "у": "y",
        "х": "x",
    },
}
VOWELS = "aeiou"

# Channel model: the cost of each edit, in nats.
LOOKALIKE_COST = 1.5
SEPARATOR_COST = 2.0
SPACING_COST = 0.5
SPLIT_COST = 3.0
REPETITION_COST = 0.5
DOUBLING_COST = 4.0
# Penalties for reading an unusual character inside a word literally.
TRUE_BREAK_COST = 3.0
TRUE_SYMBOL_COST = 6.0
TRUE_TRIPLE_COST = 5.0

NGRAM_ORDER = 5
TABLE_BITS = 21
# Count-min sketch with one table per factor. Use the minimum count, since collisions make false joins look likely.
HASH_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
SMOOTHING = 4.0
# Minimum run of single letters treated as a spaced-out word, whose spaces are cheaper to remove.
MIN_SPACED_LETTERS = 3

_SYMBOL_BITS = 12
_STATE_BITS = (NGRAM_ORDER - 1) * _SYMBOL_BITS
_BREAK, _END = ord(" "), ord("\n")
# Gap types around tokens, in order: space, space between spaced-out letters, start of text, end of text.
_WHITESPACE = " \t\r\n"
# Limits the steps or segments decoded together, so that an index and a state can be packed into 64 bits.
_LATTICE_STEPS = (1 << 15) - 1
_LATTICE_NODES = 1 << 17
# Vectorisation does not pay off below this many segments, so the longest ones are decoded sequentially.
_LONGEST_STRETCHES = 48
_NGRAM_BATCH_SIZE = 1 << 19
_CACHE_BITS = 20
_CACHE_ENTRY_DTYPE = np.dtype([("gram", np.int64), ("cost", float)])
# Costs are quantised to this unit, so sums are exact and do not depend on how a text is segmented.
_COST_UNIT = 2.0**-32
_TOKEN_CHAR_PATTERN = rf"[\pL\pM{''.join(LOOKALIKES)}]"


class _Arcs(NamedTuple):
    """Arc table: the ``first`` index and ``number`` of arcs per kind, and the output character and cost per arc."""

    first: np.ndarray
    number: np.ndarray
    char: np.ndarray
    cost: np.ndarray

    def of(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand kinds into their arcs, in order. Return each arc's index into ``kind`` and into the table."""
        arc_counts = self.number[kind]
        kind_idx = np.repeat(np.arange(len(kind)), arc_counts)
        return (
            kind_idx,
            np.arange(len(kind_idx))
            + (self.first[kind] + arc_counts - np.cumsum(arc_counts))[kind_idx],
        )


class _EncodedTokens(NamedTuple):
    """Distinct tokens, each prefixed with a gap, indexed by character ``offsets`` and ``step_offsets``.

    Each character has a ``kind`` and a literal reading (``plain``). ``opens`` flags those that start a step.
    """

    offsets: np.ndarray
    step_offsets: np.ndarray
    kind: np.ndarray
    plain: np.ndarray
    is_letter: np.ndarray
    opens: np.ndarray
    gap_kinds: np.ndarray
    arcs: _Arcs


class _Lattice(NamedTuple):
    """Decoding lattice whose states encode the most recently decoded letters.

    Each step has a ``kind``. ``certain`` holds the state after the step if it is known in advance, otherwise -1.

    For each arc, ``ahead`` packs the symbols whose cost depends on the state, the first in the lowest bits.
    Following an arc shifts the state left by multiplying it by ``factor``, then appends ``tail``.
    """

    kind: np.ndarray
    certain: np.ndarray
    arcs: _Arcs
    ahead: np.ndarray
    factor: np.ndarray
    tail: np.ndarray

    def moves(
        self, step: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent index, arc and next state of every transition from the (step, state) pairs."""
        parent, arc = self.arcs.of(self.kind[step])
        next_state = self.certain.take(step).take(parent)
        unresolved = np.flatnonzero(next_state < 0)
        prev_state = state.take(parent.take(unresolved))
        arc_idx = arc.take(unresolved)
        next_state[unresolved] = _last(
            prev_state * self.factor.take(arc_idx) | self.tail.take(arc_idx),
            NGRAM_ORDER - 1,
        )
        return parent, arc, next_state

    def cost(
        self, surprise: Callable, state: np.ndarray, arc: np.ndarray
    ) -> np.ndarray:
        """Return the cost of each arc from its state, excluding letters that cost the same on all paths."""
        return self.arcs.cost.take(arc) + _compute_lookahead_cost(
            surprise, state, self.ahead.take(arc)
        )


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Character language model storing within-word n-gram counts, up to order five, in fixed-size hash tables."""

    counts: np.ndarray
    _recent: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _CACHE_BITS, _CACHE_ENTRY_DTYPE),
        init=False,
        repr=False,
    )

    @classmethod
    def fit(cls, documents: DataFrame) -> CharacterModel:
        """Count n-grams in the alphabetic words of each full ``text``. Each task emits one sparse count table."""
        configure_arrow_batch_size(documents.sparkSession)
        texts = documents.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(_count_ngram_slots, "slot long, count double")
        totals = (
            partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(len(HASH_FACTORS) << TABLE_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol, interpolated with lower orders."""
        probability = np.full(len(ngrams), 1 / 64)
        for slots in _compute_hash_slots(ngrams):
            ngram_count, context_count = self.counts.take(slots).min(axis=0)
            probability = (
                np.minimum(ngram_count, context_count) + SMOOTHING * probability
            ) / (context_count + SMOOTHING)
        return -np.log(probability)

    def restore(self, texts: pa.Array, with_fragments: bool = False) -> TokenisedTexts:
        """Decode texts into their most likely lower-case words, dropping words whose source contains no letter.

        ``with_fragments`` appends the fragments of each rejoined word after all decoded words, without splitting
        spaced-out letters again. This preserves any word that was wrongly joined to its neighbour.
        """
        words = _tokenise_and_normalise(texts)
        if not len(words.code):
            return words
        tokens = _encode_tokens(words.vocabulary)
        gap = _classify_gaps(words)
        lattice, gap_steps = _build_lattice(self._cost, tokens, words.code, gap)
        literal_path = lattice.arcs.char[lattice.arcs.first][lattice.kind]
        path = self._cheapest_path(lattice, literal_path)
        return _path_to_words(
            words,
            tokens,
            gap,
            gap_steps,
            path,
            np.flatnonzero(path != literal_path),
            with_fragments,
        )

    def _cheapest_path(self, lattice: _Lattice, literal_path: np.ndarray) -> np.ndarray:
        """Return the decoded character at each step. Ambiguous segments are deduplicated and batched by length."""
        start, length, state, canonical = _stretches(
            lattice.kind, literal_path, lattice.certain
        )
        path = literal_path.copy()
        is_duplicate = canonical != np.arange(len(canonical))
        pending = np.flatnonzero(~is_duplicate)
        pending = pending[
            np.argsort(
                (-length[pending]).astype(np.min_scalar_type(-length.max())),
                kind="stable",
            )
        ]
        longest = pending[:_LONGEST_STRETCHES]
        pending = pending[_LONGEST_STRETCHES:]
        batches = np.split(
            pending, runs(lengths_to_offsets(length[pending])[:-1] // _LATTICE_STEPS)[0]
        )
        for decode, batch in [
            (_viterbi_sequential, longest),
            *((_viterbi_batched, batch) for batch in batches),
        ]:
            for step_idx, arc in decode(
                self._cost, lattice, start[batch], length[batch], state[batch]
            ):
                path[step_idx] = lattice.arcs.char[arc]
        path[concat_ranges(start[is_duplicate], length[is_duplicate])] = path[
            concat_ranges(start[canonical[is_duplicate]], length[is_duplicate])
        ]
        return path

    def _cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's surprisal, computing it only on a cache miss. A break after a break costs zero."""
        cached = self._recent.take(_hash(ngrams, HASH_FACTORS[0], _CACHE_BITS))
        cost = cached["cost"].copy()
        misses = np.flatnonzero(cached["gram"] != ngrams)
        if len(misses):
            encoded = pa.array(ngrams[misses]).dictionary_encode()
            cost[misses] = self._remember(encoded.dictionary.to_numpy()).take(
                encoded.indices
            )
        return cost

    def _remember(self, ngrams: np.ndarray) -> np.ndarray:
        """Cache and return costs for n-grams not in their primary slot, moving evicted entries to the adjacent slot."""
        slot = _hash(ngrams, HASH_FACTORS[0], _CACHE_BITS)
        entries = self._recent.take(slot ^ 1)
        evicted = self._recent.take(slot)
        misses = np.flatnonzero(entries["gram"] != ngrams)
        entries["gram"] = ngrams
        entries["cost"][misses] = (
            np.rint(self.surprise(ngrams[misses]) / _COST_UNIT)
            * _COST_UNIT
            * (ngrams[misses] != 0)
        )
        occupied = np.flatnonzero(evicted["gram"])
        self._recent.put(slot[occupied] ^ 1, evicted.take(occupied))
        self._recent.put(slot, entries)
        return entries["cost"]


class SharedCharacterModel:
    """Fixed-size broadcast model. Each worker builds it once, so its cost cache is reused across batches."""

    def __init__(self, spark: SparkSession, model: CharacterModel):
        self._shared = spark.sparkContext.broadcast({"counts": model.counts})

    @property
    def value(self) -> CharacterModel:
        """The worker's model instance, built lazily for use within a task."""
        payload = self._shared.value
        if "model" not in payload:
            payload["model"] = CharacterModel(payload["counts"])
        return payload["model"]


def with_restored_text(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the decoded words of ``text`` in lower case, without numbers or punctuation."""
    broadcast_model = SharedCharacterModel(documents.sparkSession, model)

    def restore(texts: pa.Array) -> pa.Array:
        row, code, vocabulary = broadcast_model.value.restore(texts)
        offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocabulary.take(code)), " "
        )

    return documents.withColumn(
        "restored", make_text_udf(restore, "string")(text_or_empty())
    )


def _viterbi_batched(
    surprise: Callable,
    lattice: _Lattice,
    start: np.ndarray,
    length: np.ndarray,
    state: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run exact Viterbi decoding vectorised across segments, yielding step indices and the arcs chosen for them.

    Segments must be sorted by descending length, so that active paths precede finished ones. All paths through
    a segment end in the same state.
    """
    segment = np.arange(len(start))
    cost = np.zeros(len(start))
    backpointers = []
    while len(segment):
        parent, arc, next_state = lattice.moves(
            start.take(segment) + len(backpointers), state
        )
        segment = segment.take(parent)
        cost = cost.take(parent) + lattice.cost(surprise, state.take(parent), arc)
        best = _argmin_by_key(segment << _STATE_BITS | next_state, cost)
        backpointers.append(np.array((arc.take(best), parent.take(best)), np.int32))
        best = best[: len(best) - np.count_nonzero(length == len(backpointers))]
        segment = segment.take(best)
        state = next_state.take(best)
        cost = cost.take(best)

    path_nodes = segment
    while backpointers:
        arc, parent = backpointers.pop()
        path_nodes = np.append(
            path_nodes,
            np.arange(
                len(arc) - np.count_nonzero(length == len(backpointers) + 1), len(arc)
            ),
        )
        yield start[: len(path_nodes)] + len(backpointers), arc.take(path_nodes)
        path_nodes = parent.take(path_nodes)


def _viterbi_sequential(
    surprise: Callable,
    lattice: _Lattice,
    start: np.ndarray,
    length: np.ndarray,
    state: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Viterbi-decode a few long segments as one chain, scoring transitions a window at a time before comparing them."""
    step_idx = concat_ranges(start, length)
    chain = lattice._replace(
        kind=lattice.kind[step_idx], certain=lattice.certain[step_idx]
    )
    chain.certain[np.cumsum(length)[:-1] - 1] = state[1:]
    first_step = 0
    state = state[:1]
    min_costs = [0.0]
    windows = []
    while first_step < len(step_idx):
        nodes = _enumerate_states(chain, first_step, state)
        step = nodes >> _STATE_BITS
        state = _last(nodes, NGRAM_ORDER - 1)
        num_inner = np.searchsorted(step, step[-1])
        parent, arc, next_state = chain.moves(
            first_step + step[:num_inner], state[:num_inner]
        )
        child = np.searchsorted(nodes, (step[parent] + 1) << _STATE_BITS | next_state)
        transitions = zip(
            parent.tolist(),
            child.tolist(),
            chain.cost(surprise, state[parent], arc).tolist(),
        )
        min_costs = min_costs + [inf] * (len(nodes) - len(min_costs))
        best = [0] * len(nodes)
        for transition_idx, (source, target, cost) in enumerate(transitions):
            if min_costs[source] + cost < min_costs[target]:
                min_costs[target], best[target] = (
                    min_costs[source] + cost,
                    transition_idx,
                )
        windows.append(
            (
                step_idx[first_step : first_step + step[-1]],
                num_inner,
                np.array((arc[best], parent[best]), np.int32),
            )
        )
        first_step = first_step + step[-1]
        state = state[num_inner:]
        min_costs = min_costs[num_inner:]
        min_costs = np.subtract(min_costs, min(min_costs)).tolist()

    node = 0
    for steps, num_inner, (arc, parent) in reversed(windows):
        path = [num_inner + node]
        for _ in steps:
            path.append(parent[path[-1]])
        node = path.pop()
        yield steps, arc[path[::-1]]


def _enumerate_states(
    chain: _Lattice, first_step: int, state: np.ndarray
) -> np.ndarray:
    """Return the candidate states from ``first_step`` onwards as sorted (step, state) keys, up to the size limits.

    The search is also seeded with a word break before every step, which bounds its depth by the context length.
    """
    num_steps = min(len(chain.kind) - first_step, _LATTICE_STEPS)
    nodes = frontier = np.append(state, np.arange(1, num_steps) << _STATE_BITS)
    while len(frontier := frontier[frontier >> _STATE_BITS < num_steps]):
        step = frontier >> _STATE_BITS
        parent, _, next_state = chain.moves(
            first_step + step, _last(frontier, NGRAM_ORDER - 1)
        )
        frontier = distinct((step[parent] + 1) << _STATE_BITS | next_state)
        frontier = frontier[
            nodes.take(np.searchsorted(nodes, frontier), mode="clip") != frontier
        ]
        nodes = np.sort(np.append(nodes, frontier), kind="stable")
        while len(nodes) > _LATTICE_NODES and num_steps > 1:
            num_steps //= 2
            nodes = nodes[nodes >> _STATE_BITS <= num_steps]
    return nodes


def _compute_lookahead_cost(
    surprise: Callable, state: np.ndarray, lookahead: np.ndarray
) -> np.ndarray:
    """Return the cost of the packed ``lookahead`` symbols from each state. 0 means a break and -1 no symbols."""
    indices = [np.flatnonzero(lookahead >= 0)]
    lookahead = lookahead.take(indices[0])
    ngrams = [state.take(indices[0]) << _SYMBOL_BITS | _last(lookahead, 1)]
    while len(remaining := np.flatnonzero(lookahead >= 1 << _SYMBOL_BITS)):
        lookahead = lookahead.take(remaining) >> _SYMBOL_BITS
        indices.append(indices[-1].take(remaining))
        ngrams.append(
            _last(ngrams[-1].take(remaining), NGRAM_ORDER - 1) << _SYMBOL_BITS
            | _last(lookahead, 1)
        )
    return np.bincount(
        np.concatenate(indices), surprise(np.concatenate(ngrams)), len(state)
    )


def _path_to_words(
    words: TokenisedTexts,
    tokens: _EncodedTokens,
    gap: np.ndarray,
    gap_steps: np.ndarray,
    path: np.ndarray,
    changed_steps: np.ndarray,
    with_fragments: bool,
) -> TokenisedTexts:
    """Convert a decoded path to words, reusing alphabetic tokens that neither contain nor border a changed step."""
    row, code, vocabulary = words
    char_counts = np.diff(tokens.offsets)
    step_counts = np.diff(tokens.step_offsets)
    letter_counts = np.diff(lengths_to_offsets(tokens.is_letter)[tokens.offsets])
    is_changed = (
        (letter_counts == 0) | (letter_counts != pc.utf8_length(vocabulary).to_numpy())
    )[code]
    is_changed[
        np.searchsorted(gap_steps, [changed_steps - 1, changed_steps], "right") - 1
    ] = True
    unchanged = np.flatnonzero(~is_changed)
    changed = np.flatnonzero(is_changed)

    char_counts = char_counts[code[changed]]
    step_counts = step_counts[code[changed]]
    char_idx = concat_ranges(tokens.offsets[code[changed]], char_counts)
    token_idx = np.repeat(changed, char_counts)
    decoded = tokens.plain[char_idx]
    is_letter = tokens.is_letter[char_idx]
    decoded[tokens.opens[char_idx]] = path[
        concat_ranges(gap_steps[changed], step_counts)
    ]
    if with_fragments:
        spaces = lengths_to_offsets(char_counts)[:-1][
            gap[changed] == _WHITESPACE.index(" ")
        ]
        positions, fragments = _find_word_fragments(
            decoded, spaces[decoded[spaces] == 0]
        )
        decoded = np.append(decoded, fragments)
        is_letter = np.append(is_letter, is_letter[positions])
        token_idx = np.append(token_idx, len(code) + token_idx[positions])
    breaks = np.flatnonzero(decoded == _BREAK)
    is_word = np.logical_or.reduceat(is_letter, breaks)
    rebuilt_words = _split(
        decoded[decoded > 0].astype("<u4").tobytes().decode("utf-32-le"), " "
    )[1:].filter(is_word)

    is_used = np.bincount(code[unchanged], minlength=len(vocabulary)) > 0
    encoded = pa.concat_arrays(
        [vocabulary.filter(is_used), rebuilt_words]
    ).dictionary_encode()
    codes = np.append(
        (np.cumsum(is_used) - 1)[code[unchanged]],
        encoded.indices.to_numpy()[is_used.sum() :],
    )
    token_idx = np.append(unchanged, token_idx[breaks[is_word]])
    order = np.argsort(token_idx, kind="stable")
    return TokenisedTexts(
        row.take(token_idx[order], mode="wrap"), codes[order], encoded.dictionary
    )


def _find_word_fragments(
    decoded: np.ndarray, removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reinsert ``removed`` spaces. Return the positions and characters of the affected words, with leading breaks."""
    breaks = np.append(np.flatnonzero(decoded == _BREAK), len(decoded))
    word_idx = distinct(np.searchsorted(breaks, removed))
    positions = concat_ranges(
        breaks[word_idx - 1], breaks[word_idx] - breaks[word_idx - 1]
    )
    fragments = decoded[positions]
    fragments[np.searchsorted(positions, removed)] = _BREAK
    return positions, fragments


def _get_candidate_readings(
    char: str, repeats: int, is_elongated: bool, is_inner: bool
) -> list[tuple[str, float]]:
    """Return a character's (reading, cost) candidates, with the literal reading first. NUL denotes a deletion.

    ``repeats`` counts the identical characters directly before it. ``is_elongated`` means it is in a run of three,
    or is a space after a single letter within a token. ``is_inner`` means it has letters or look-alikes on both sides.
    """
    if char == "\n":
        return [(char, 0)]
    if char in " \t":
        return [
            (" ", 0),
            ("\0", SPACING_COST if is_elongated or char == "\t" else SPLIT_COST),
        ]
    substitutes = VOWELS if is_inner and char == "*" else LOOKALIKES.get(char, "")
    alternatives = [(letter, LOOKALIKE_COST) for letter in substitutes]
    if repeats:
        alternatives.append(("\0", REPETITION_COST if is_elongated else DOUBLING_COST))
    if _is_letter(char):
        return [(char, TRUE_TRIPLE_COST * (repeats == 2)), *alternatives]
    if is_inner and not char.isdigit():
        alternatives.append(("\0", SEPARATOR_COST))
    is_symbol = char in LOOKALIKES and (is_inner or char != "!")
    return [
        (" ", TRUE_SYMBOL_COST if is_symbol else TRUE_BREAK_COST * is_inner),
        *alternatives,
    ]


def _encode_tokens(vocabulary: pa.Array) -> _EncodedTokens:
    """Encode each token's characters, truncating runs of the same character to three."""
    chars = np.roll(_code_points(_join_lines(vocabulary)), 1)
    is_repeat = (chars == np.roll(chars, 1)) & (chars != _END)
    chars = chars[~(is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2))]
    kind, arcs, is_letter = _classify_chars(chars)
    kind, gap_kinds = np.split(kind, [len(chars)])
    literal_chars = arcs.char[arcs.first]
    is_step_start = ((arcs.number > 1) | (literal_chars <= _BREAK)).take(kind)
    offsets, step_offsets = (
        np.flatnonzero(np.append(part == _END, True))
        for part in (chars, chars[is_step_start])
    )
    return _EncodedTokens(
        offsets,
        step_offsets,
        kind,
        literal_chars.take(kind),
        is_letter,
        is_step_start,
        gap_kinds,
        arcs,
    )


def _classify_gaps(words: TokenisedTexts) -> np.ndarray:
    """Return the type of gap before each word, as an index into ``_WHITESPACE``."""
    is_single = pc.match_substring_regex(words.vocabulary, "^.!*$").to_numpy(
        zero_copy_only=False
    )[words.code]
    _, run_lengths = runs(is_single, words.row)
    is_spaced = (
        is_single
        & np.roll(is_single, 1)
        & np.repeat(run_lengths >= MIN_SPACED_LETTERS, run_lengths)
    )
    return np.where(
        run_start_mask(words.row),
        _WHITESPACE.index("\r"),
        is_spaced * _WHITESPACE.index("\t"),
    )


def _build_lattice(
    surprise: Callable, tokens: _EncodedTokens, code: np.ndarray, gap: np.ndarray
) -> tuple[_Lattice, np.ndarray]:
    """Return the lattice for all texts that contain words, and the step index of the gap before each word."""
    step_starts = np.flatnonzero(tokens.opens)
    letter_counts = np.diff(step_starts, append=len(tokens.opens)) - 1
    context_lengths = np.minimum(letter_counts, NGRAM_ORDER - 1)
    heads = pa.array(
        _pack_symbols(tokens.plain, step_starts + 1, 1, context_lengths)
    ).dictionary_encode()
    tail = _pack_symbols(tokens.plain, step_starts + letter_counts, -1, context_lengths)

    is_last = np.roll(gap == _WHITESPACE.index("\r"), -1)
    step_counts = np.diff(tokens.step_offsets)[code] + is_last
    source_idx = concat_ranges(tokens.step_offsets[code], step_counts)
    offsets = lengths_to_offsets(step_counts)
    gap_steps = offsets[:-1]
    end_steps = offsets[1:][is_last] - 1
    source_idx[end_steps] = 0
    first_kind = tokens.kind[step_starts][source_idx]
    first_kind[gap_steps], first_kind[end_steps] = (
        tokens.gap_kinds[gap],
        tokens.gap_kinds[_WHITESPACE.index("\n")],
    )
    head = heads.indices.to_numpy().astype(np.int64)[source_idx]
    tail = tail[source_idx]
    head[end_steps], tail[end_steps] = len(heads.dictionary), 0
    kinds = pa.array(head << 32 | first_kind).dictionary_encode()
    kind = kinds.indices.to_numpy().astype(np.int64)

    head, first_kind = np.divmod(kinds.dictionary.to_numpy(), 1 << 32)
    head = np.append(heads.dictionary, 0)[head]
    has_known_state = (tokens.arcs.number[first_kind] == 1) | (
        head != _last(head, NGRAM_ORDER - 2)
    )
    return (
        _Lattice(
            kind,
            np.where(has_known_state[kind], tail, -1),
            *_build_step_arcs(surprise, tokens.arcs, first_kind, head),
        ),
        gap_steps,
    )


def _build_step_arcs(
    surprise: Callable, arcs: _Arcs, first_kind: np.ndarray, head: np.ndarray
) -> tuple:
    """Build lattice arcs for steps made of a ``first_kind`` character followed by letters starting with ``head``."""
    step, arc = arcs.of(first_kind)
    char = arcs.char[arc]
    head = head[step]
    arc_counts = arcs.number[first_kind]
    is_break = (char > 0) & (char <= _BREAK)
    letters = np.where(
        char > _BREAK, head << _SYMBOL_BITS | _encode_symbols(char), head
    )
    factor = np.where(is_break, 0, 1)
    tail = np.zeros(len(arc), np.int64)
    cost = arcs.cost[arc] + _compute_lookahead_cost(
        surprise, tail, np.where(is_break, head, -1)
    )
    for position in range(NGRAM_ORDER):
        symbol = _last(letters >> position * _SYMBOL_BITS, 1)
        bits = (symbol > 0) * _SYMBOL_BITS
        factor = factor << bits
        tail = tail << bits | symbol
    lookahead = np.select([is_break, letters > 0], [0, letters], -1)
    return (
        _Arcs(lengths_to_offsets(arc_counts)[:-1], arc_counts, char, cost),
        lookahead,
        factor,
        tail,
    )


def _pack_symbols(
    chars: np.ndarray, start: np.ndarray, direction: int, count: np.ndarray
) -> np.ndarray:
    """Pack up to four symbols from each start position into an integer, the first in the lowest bits."""
    packed = np.zeros(len(start), np.int64)
    for position in reversed(range(NGRAM_ORDER - 1)):
        packed = packed << _SYMBOL_BITS | _encode_symbols(
            chars.take(start + direction * position, mode="clip")
        )
    return _last(packed, count)


def _classify_chars(chars: np.ndarray) -> tuple[np.ndarray, _Arcs, np.ndarray]:
    """Return the character kinds followed by the gap kinds, the arc table for those kinds, and a letter mask."""
    is_letter = _char_mask(_is_letter, chars)
    in_word = is_letter | _char_mask(LOOKALIKES.__contains__, chars)
    is_repeat = chars == np.roll(chars, 1)
    is_third = is_repeat & np.roll(is_repeat, 1)
    is_elongated = (
        is_third
        | np.roll(is_third, -1)
        | ((chars == _BREAK) & (np.roll(chars, 2) <= _BREAK))
    )
    is_inner = np.roll(in_word, 1) & np.roll(in_word, -1)
    features = chars << 4 | (
        (is_repeat + is_third.astype(np.uint8)) * 4
        | is_elongated * np.uint8(2)
        | is_inner
    )
    kinds = pa.array(
        np.append(features, _code_points(_WHITESPACE) << 4)
    ).dictionary_encode()
    arcs = [
        _get_candidate_readings(
            chr(kind >> 4), kind >> 2 & 3, bool(kind & 2), bool(kind & 1)
        )
        for kind in kinds.dictionary.to_pylist()
    ]
    kind = kinds.indices.to_numpy()
    arc_counts = np.array([len(candidates) for candidates in arcs])
    arc_char, arc_cost = zip(
        *((ord(char), cost) for candidates in arcs for char, cost in candidates)
    )
    arc_table = _Arcs(
        lengths_to_offsets(arc_counts)[:-1],
        arc_counts,
        np.array(arc_char, np.int32),
        np.array(arc_cost),
    )
    return kind, arc_table, is_letter


def _stretches(
    kind: np.ndarray, literal_path: np.ndarray, certain: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each ambiguous segment's start, length, initial state and canonical index for deduplication.

    After an unambiguous break, or enough unambiguous letters to fill the model's context, all paths converge on one
    ``certain`` state. Decoding the segments between those points independently gives the globally optimal path.
    """
    offsets = np.append(0, np.flatnonzero(certain >= 0) + 1)
    is_ambiguous = literal_path[offsets[:-1]] != _END
    start = offsets[:-1][is_ambiguous]
    length = np.diff(offsets)[is_ambiguous]
    state = certain[start - 1]
    segment_ids = np.arange(len(start))
    bits = len(start).bit_length() + 1

    digest = (
        np.diff(lengths_to_offsets(mix64(kind).view(np.int64))[offsets])[is_ambiguous]
        + state
    )
    slot = _hash(digest, HASH_FACTORS[0], bits)
    hash_table = np.empty(1 << bits, np.int32)
    hash_table[slot] = segment_ids
    canonical = hash_table[slot]
    candidates = np.flatnonzero(canonical != segment_ids)
    matches = canonical[candidates]
    candidates = candidates[
        (state[candidates] == state[matches]) & (length[candidates] == length[matches])
    ]
    mismatches = (
        kind[concat_ranges(start[candidates], length[candidates])]
        != kind[concat_ranges(start[canonical[candidates]], length[candidates])]
    )
    duplicates = candidates[
        np.diff(lengths_to_offsets(mismatches)[lengths_to_offsets(length[candidates])])
        == 0
    ]
    segment_ids[duplicates] = canonical[duplicates]
    return start, length, state, segment_ids


def _argmin_by_key(key: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(key, kind="stable")
    is_first = run_start_mask(key[order])
    if is_first.all():
        return order
    group, cost = np.cumsum(is_first) - 1, cost[order]
    min_costs = cost[is_first]
    np.minimum.at(min_costs, group, cost)
    min_idx = np.flatnonzero(cost == min_costs[group])
    return order[min_idx[run_start_mask(group[min_idx])]]


def _tokenise_and_normalise(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts, apply NFKC normalisation and case folding, and trim punctuation from each token."""
    words = TokenisedTexts.of(texts)
    normalised = unicodedata.normalize("NFKC", _join_lines(words.vocabulary)).casefold()
    punctuation = pc.replace_substring_regex(
        _alphabet(_code_points(normalised)), _TOKEN_CHAR_PATTERN, ""
    ).as_py()
    encoded = pc.utf8_trim(
        _split(normalised, "\n")[:-1], punctuation
    ).dictionary_encode()
    return TokenisedTexts(
        words.row, encoded.indices.to_numpy()[words.code], encoded.dictionary
    )


def _count_ngram_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(HASH_FACTORS) << TABLE_BITS)
    chunks = (
        batch["text"][part] for batch in batches for part in chunk_slices(batch["text"])
    )
    for ngram_batch in rebatch_arrays(
        map(_extract_ngram_counts, chunks), _NGRAM_BATCH_SIZE
    ):
        ngrams, frequencies = _sum_by_key(*ngram_batch.T)
        for slots in _compute_hash_slots(ngrams):
            for index in np.ndindex(slots.shape[:-1]):
                np.add.at(counts, slots[index], frequencies)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})


def _extract_ngram_counts(texts: pa.Array) -> np.ndarray:
    """Return one (n-gram, count) row per distinct n-gram in the alphabetic words."""
    words = _tokenise_and_normalise(texts)
    is_alpha = _is_alphabetic(words.vocabulary)
    vocabulary = words.vocabulary.filter(is_alpha)
    frequencies = np.bincount(words.code, minlength=len(is_alpha))[is_alpha]
    weights = np.repeat(
        frequencies.astype(float), pc.utf8_length(vocabulary).to_numpy() + 1
    )
    ngrams, frequencies = _sum_by_key(
        _encode_ngrams(_code_points(_join_lines(vocabulary))), weights
    )
    return np.column_stack((ngrams, frequencies.astype(np.int64)))


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), weights
    )


def _is_alphabetic(tokens: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(tokens, r"^[\pL\pM]+$").to_numpy(
        zero_copy_only=False
    )


def _encode_ngrams(chars: np.ndarray) -> np.ndarray:
    """Pack each character and up to four preceding letters of the same word into an integer n-gram."""
    ngrams = symbols = _encode_symbols(chars).astype(np.int64)
    in_word = np.roll(symbols, 1) > 0
    for _ in range(NGRAM_ORDER - 1):
        ngrams = (np.roll(ngrams, 1) * in_word) << _SYMBOL_BITS | symbols
    return ngrams


def _compute_hash_slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the per-table count slots of the n-grams and their contexts for each order, lowest first."""
    factors = np.array(HASH_FACTORS, np.uint64)
    table_offsets = np.arange(len(HASH_FACTORS)) << TABLE_BITS
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = _last(ngrams, order)
        keys = np.array(
            (suffixes << 4 | 2 * order, suffixes >> _SYMBOL_BITS << 4 | 2 * order + 1)
        )
        yield _hash(keys, factors[:, None, None], TABLE_BITS) + table_offsets[
            :, None, None
        ]


def _hash(values: np.ndarray, factor: int | np.ndarray, bits: int) -> np.ndarray:
    hashes = values.view(np.uint64) * np.uint64(factor)
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _last(ngrams: np.ndarray, symbols: int) -> np.ndarray:
    return ngrams & ((1 << symbols * _SYMBOL_BITS) - 1)


def _encode_symbols(chars: np.ndarray) -> np.ndarray:
    """Hash code points into ``_SYMBOL_BITS`` bits, reserving 0 for word boundaries."""
    return np.where(chars > _BREAK, chars % ((1 << _SYMBOL_BITS) - 1) + 1, 0)


def _is_letter(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


def _char_mask(predicate, chars: np.ndarray) -> np.ndarray:
    lookup = np.zeros(chars.max() + 1, bool)
    lookup[[ord(char) for char in _alphabet(chars) if predicate(char)]] = True
    return lookup.take(chars)


def _alphabet(chars: np.ndarray) -> str:
    return "".join(map(chr, np.flatnonzero(np.bincount(chars))))


def _join_lines(strings: pa.Array) -> str:
    lines = pa.concat_arrays([strings.cast(pa.string()), pa.array([""])])
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
        0
    ].as_py()


def _split(text: str, separator: str) -> pa.Array:
    return pc.split_pattern(pa.array([text]), separator).flatten()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
