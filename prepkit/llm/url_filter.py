"""URL filters: all wildcard rules tested at once with a bit-parallel automaton.

Each rule is a glob over a canonical URL, ``.host/path``. A rule's literals
become bits of a row of 64-bit words, and one Shift-And step per byte moves all
rules forward together, for a whole batch of URLs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import table, utf8

#: Host and path rules with their verdicts. A rule covers its host, all
#: subdomains, and every path that starts with its own.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Globs that block a URL which no site rule covers.
BLOCKED_GLOBS = ("**casino**", "**adult-**", "**pills.**", "**/wp-login**", "**.exe")


class GlobAutomaton:
    """Matches many globs against many byte strings at once.

    ``*`` stands for any bytes but ``/``, ``**`` for any bytes, ``?`` for one
    byte but ``/``. A glob has to match the whole string.
    """

    def __init__(self, globs: list[str]) -> None:
        tokens = [_tokens(g.encode()) for g in globs]
        n_words = sum(len(t) for t in tokens) // 64 + 1
        #: what each byte lets a bit take over from its left neighbour, and keep
        self.step = np.zeros((256, n_words), np.uint64)
        self.stay = np.zeros((256, n_words), np.uint64)
        self.start = np.zeros(n_words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        bit = 0
        for glob in tokens:
            for k, (accepts, loops) in enumerate(glob):
                word, flag = bit // 64, np.uint64(1 << (bit % 64))
                if k == 0:
                    self.start[word] |= flag
                else:
                    self.step[accepts, word] |= flag
                self.stay[loops, word] |= flag
                bit += 1
            self.final.append((word, flag))

    def matches(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row of booleans per string, with a column per glob."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = starts[:-1][order], lengths[order]
        state = np.repeat(self.start[None, :], len(order), axis=0)
        live = len(order)
        for at in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths[:live], -at, "left"))
            now, byte = state[:live], data[begins[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(order), len(self.final)), bool)
        for k, (word, flag) in enumerate(self.final):
            found[order, k] = (state[:, word] & flag) != 0
        return found


def _tokens(glob: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per bit: the bytes that lead to it and those that it waits through; the first is the start."""
    none, every = np.zeros(256, bool), np.ones(256, bool)
    segment = every.copy()
    segment[ord("/")] = False
    out, k = [[none, none]], 0
    while k < len(glob):
        if glob[k:k + 2] == b"**":
            out[-1][1], k = every, k + 2
        elif glob[k:k + 1] == b"*":
            out[-1][1], k = out[-1][1] | segment, k + 1
        else:
            accepts = segment
            if glob[k:k + 1] != b"?":
                accepts = none.copy()
                accepts[glob[k]] = True
            out.append([accepts, none])
            k += 1
    return [(a, b) for a, b in out]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, url: str = "url", site_rules: dict[str, str] | None = None,
               blocked_globs: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest site rule that covers a URL decides; where none does, ``rule``
    is null and the URL is blocked if a glob matches it. A null URL or one
    without ``://`` has an empty host and path, which nothing covers: it is
    allowed. Columns of those names are replaced.
    """
    rules = sorted((SITE_RULES if site_rules is None else site_rules).items(), key=lambda r: (-len(r[0]), r[0]))
    automaton = GlobAutomaton([f"*.{rule}**" for rule, _ in rules] + list(blocked_globs))
    names = np.array([rule for rule, _ in rules] + [None], object)
    verdicts = np.array([verdict for _, verdict in rules] + ["allow"], object)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(canonical: pa.Array) -> pa.Array:
        found = automaton.matches(*utf8(canonical))
        covered = found[:, :len(rules)]
        first = np.where(covered.any(axis=1), covered.argmax(axis=1) if len(rules) else 0, len(rules))
        verdict = verdicts[first]
        verdict[(first == len(rules)) & found[:, len(rules):].any(axis=1)] = "block"
        return pa.StructArray.from_arrays([pa.array(names[first], pa.string()), pa.array(verdict, pa.string())],
                                          ["rule", "verdict"])

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judgement = judged(F.concat(F.lit("."), F.col("host"), F.col("path")))
    return (parts.withColumn("verdict", judgement)
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every crawled page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
