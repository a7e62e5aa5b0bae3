"""Allow or block URLs by wildcard rules, evaluated together in one bit-parallel automaton.

Each rule compiles to a chain of states with one bit per state, and the chains are packed into as
many 64-bit words as needed. Each input byte then takes a shift and two masks, whatever the rules
(Shift-And with self-loops: Navarro and Raffinot, Flexible Pattern Matching in Strings, 2002).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit, regexp_extract

from visitlake.llm.batches import utf8_bytes
from visitlake.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

# A canonical URL is a dot, the host, this byte, and the path. The byte never occurs in UTF-8.
_SEPARATOR_BYTE = 0xFF
_ALL_BYTES = tuple(range(_SEPARATOR_BYTE))
_UTF8_CONTINUATION_BYTES = tuple(range(0x80, 0xC0))
_UTF8_START_BYTES = tuple(
    byte for byte in _ALL_BYTES if byte not in _UTF8_CONTINUATION_BYTES
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_STATE_WORDS_PER_BATCH = 1 << 17


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with `path`.

    In both `host` and `path`, `*` matches any sequence of characters and `?` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


# Hosts and paths that rarely contain useful training text.
SPAM_PATTERNS = (
    Rule(BLOCK, "*casino*"),
    Rule(BLOCK, "*cheap-pills*"),
    Rule(BLOCK, "spam-*"),
    Rule(BLOCK, "xxx"),
    Rule(BLOCK, "*", "*/wp-admin/"),
    Rule(BLOCK, "*", "*/wp-login.php"),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallbacks: Sequence[Rule] = SPAM_PATTERNS,
    default: str = ALLOW,
) -> DataFrame:
    """Add host, path, rule, fallback and verdict columns based on `url`, in one shuffle-free pass.

    The host follows the first `://` and is ASCII-lowercased. The path ends at any `?` or `#`. The
    longest matching rule in `rules` sets the verdict, and BLOCK wins ties. If none matches,
    `fallbacks` are tried the same way, then `default` applies. The winning rule's name is recorded
    in the `rule` or `fallback` column.

    A null URL, or one without `://`, has an empty host and path. Each row is classified
    independently, on its full URL. Existing columns with the output names are replaced.
    """
    ranked_rules = [
        *sorted(rules, key=_precedence),
        *sorted(fallbacks, key=_precedence),
    ]
    verdicts = [*(rule.verdict for rule in ranked_rules), default]
    if invalid_verdicts := set(verdicts) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    names = [rule.name for rule in ranked_rules]
    outcomes = pa.StructArray.from_arrays(
        [
            pa.array(
                [*names[: len(rules)], *[None] * len(fallbacks), None], pa.string()
            ),
            pa.array([*[None] * len(rules), *names[len(rules) :], None], pa.string()),
            pa.array(verdicts),
        ],
        ["rule", "fallback", "verdict"],
    )
    automaton = _Automaton(ranked_rules)

    def classify_batch(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_fits(urls))

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parts = lit("."), col("host"), lit(bytes([_SEPARATOR_BYTE])), col("path")
    canonical_url = concat(*(part.cast("binary") for part in parts))
    outcome = arrow_udf(classify_batch, "rule string, fallback string, verdict string")(
        canonical_url
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    return parsed_pages.withColumns(
        {field.name: outcome[field.name] for field in outcomes.type}
    )


def _precedence(rule: Rule) -> tuple:
    return -len(rule.name), rule.verdict != BLOCK, rule.name


class _Automaton:
    """A Shift-And NFA with per-byte masks for transitions (`enter`) and self-loops (`hold`)."""

    def __init__(self, rules: Sequence[Rule]):
        chains = [list(_iter_rule_states(rule)) for rule in rules]
        lengths = np.array([len(chain) for chain in chains], np.int64)
        self.last_states = np.cumsum(lengths) - 1
        bits = np.arange(64 * (lengths.sum() // 64 + 1))
        transitions, self_loops = np.zeros((2, 256, len(bits)), bool)
        for bit, (entry_bytes, loop_bytes) in enumerate(
            state for chain in chains for state in chain
        ):
            transitions[list(entry_bytes), bit] = self_loops[list(loop_bytes), bit] = (
                True
            )
        self.enter = _pack_bits(transitions)
        self.hold = _pack_bits(self_loops)
        self.initial = _pack_bits(np.isin(bits, self.last_states - lengths + 1))
        self.accepting = _pack_bits(np.isin(bits, self.last_states))

    def first_fits(self, urls: pa.Array) -> np.ndarray:
        """Return each canonical URL's first matching rule index, or the rule count if none."""
        data, offsets = utf8_bytes(urls)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        rule_indices = np.empty(len(urls), np.int64)
        batch_size = max(1, _MAX_STATE_WORDS_PER_BATCH // len(self.initial))
        for start in range(0, len(urls), batch_size):
            rows = length_order[start : start + batch_size]
            rule_indices[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return rule_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on a batch of URLs, which must be sorted by ascending length."""
        states = np.tile(self.initial, (len(starts), 1))
        for position, num_finished in enumerate(
            lengths.searchsorted(np.arange(lengths[-1]), "right")
        ):
            active = states[num_finished:]
            byte = data[starts[num_finished:] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (shifted & self.enter[byte]) | (active & self.hold[byte])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0, self.last_states.searchsorted(state), len(self.last_states)
        )


def _iter_rule_states(rule: Rule) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Yield (entry bytes, self-loop bytes) per state. The initial state has no entry bytes."""
    glob = (
        b"*."
        + rule.host.encode().lower()
        + bytes([_SEPARATOR_BYTE])
        + rule.path.encode()
        + b"*"
    )
    entry_bytes, loop_bytes = (), ()
    for byte in glob:
        if byte == ord("*"):
            loop_bytes = _ALL_BYTES
        else:
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = (
                (_UTF8_START_BYTES, _UTF8_CONTINUATION_BYTES)
                if byte == ord("?")
                else ((byte,), ())
            )
    yield entry_bytes, loop_bytes


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view("<u8")
