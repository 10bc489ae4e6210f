"""Allow or block web pages by their address.

Rules on hosts and paths decide first.  Addresses that no rule fits are judged by
gradient-boosted trees over lexical features, trained on labelled addresses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm import boosting

#: Most labelled addresses that the trees are trained on.
TRAINING_ROWS = 20_000
#: Host and path of each rule, and what it says.  The longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host that mark it as unwanted where no labels are at hand.
UNWANTED_TERMS = ("adult", "ads", "bet", "bets", "casino", "pills", "spam")

#: Features, each with the direction in which it may move the chance of being blocked.
FEATURES = {
    "length": 0,
    "host_length": 0,
    "host_labels": 0,
    "host_hyphens": 1,
    "depth": 0,
    "digit_ratio": 0,
    "entropy": 0,
    "parameters": 0,
    "suffix_blocked": 1,
}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both are empty without a "://"."""
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return host.encode("utf-8", "replace").lower().decode(), path


def fitting_rule(host: str, path: str, rules: Mapping[str, str]) -> str | None:
    """The longest rule whose host is this one or a parent of it and whose path begins this one."""
    fits = []
    for rule in rules:
        name, _, start = rule.partition("/")
        if f".{host}".endswith(f".{name}") and path.startswith(f"/{start}"):
            fits.append(rule)
    return max(fits, key=len, default=None)


def _suffix(host: str) -> str:
    return ".".join(host.split(".")[-2:])


def lexical_features(urls: pd.Series, suffixes: Mapping[str, float]) -> np.ndarray:
    """FEATURES of each address; ``suffixes`` has the share of blocked ones by the host's last two labels."""
    rows = []
    for url in urls.fillna(""):
        host, path = host_and_path(url)
        counts = Counter(host).values()
        rows.append(
            (
                len(url),
                len(host),
                host.count(".") + 1,
                host.count("-"),
                sum(1 for part in path.split("/") if part),
                sum(map(str.isdigit, url)) / max(len(url), 1),
                -sum(n / len(host) * log2(n / len(host)) for n in counts),
                url.partition("?")[2].count("=") if "?" in url else 0,
                suffixes.get(_suffix(host), suffixes.get("", 0.0)),
            )
        )
    return np.array(rows, float).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class UrlModel:
    trees: boosting.Trees
    suffixes: dict[str, float]

    def blocks(self, urls: pd.Series) -> np.ndarray:
        return self.trees.score(lexical_features(urls, self.suffixes)) > 0


def labelled_by_terms(pages: DataFrame, terms: tuple[str, ...] = UNWANTED_TERMS) -> DataFrame:
    """(url, blocked) of every address, blocked where a word of its host is one of ``terms``."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    return pages.where("url IS NOT NULL").select(
        "url", F.arrays_overlap(F.split(host, r"[.\-]"), F.array(*map(F.lit, terms))).alias("blocked")
    )


def fit_url_model(labelled: DataFrame, most: int = TRAINING_ROWS) -> UrlModel | None:
    """Train on ``labelled`` (url, blocked), at most ``most`` rows, drawn by a hash of the address.

    Half of the sample may come from each class.  With one class only there is nothing
    to learn: the result is None.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", "blocked").distinct()
    halves = [known.where(c).orderBy(F.xxhash64("url"), "url").limit(most // 2) for c in ("blocked", "NOT blocked")]
    rows = halves[0].union(halves[1]).toPandas().sort_values(["url", "blocked"], ignore_index=True)
    if rows.blocked.nunique() < 2:
        return None
    blocked = rows.blocked.to_numpy(float)
    overall = blocked.mean()
    groups = pd.Series(blocked).groupby([_suffix(host_and_path(u)[0]) for u in rows.url]).agg(["sum", "count"])
    suffixes = ((groups["sum"] + 20 * overall) / (groups["count"] + 20)).to_dict() | {"": overall}
    return UrlModel(boosting.fit(lexical_features(rows.url, suffixes), blocked, list(FEATURES.values())), suffixes)


def url_verdicts(pages: DataFrame, model: UrlModel | None, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): host, path, rule (null if none fits), verdict.

    A null address, or one without "://", has an empty host and path, and no rule fits
    it.  Without a model, what no rule fits is allowed.  Rows are judged one by one, so
    repeated rows get equal verdicts; an empty table gives an empty result; other
    columns are ignored.
    """

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [host_and_path(url) for url in frame["url"]]
            fits = [fitting_rule(host, path, rules) for host, path in parts]
            blocked = model.blocks(frame["url"]) if model else np.zeros(len(frame), bool)
            own = np.where(blocked, "block", "allow")
            yield pd.DataFrame(
                {
                    "page_id": frame["page_id"].to_numpy(),
                    "host": [host for host, _ in parts],
                    "path": [path for _, path in parts],
                    "rule": pd.Series(fits, dtype=object),
                    "verdict": [rules[rule] if rule else verdict for rule, verdict in zip(fits, own, strict=True)],
                }
            )

    return pages.select(F.col("page_id").cast("long"), "url").mapInPandas(
        judged, "page_id long, host string, path string, rule string, verdict string"
    )
