"""Secrets in texts, told apart by how many owners publish them.

A password or key in a text is either live or an example that tutorials and copies
repeat.  The string alone rarely tells; the corpus does: an example turns up with many
owners, a live credential with the one it belongs to.  So every candidate's digest is
counted over all texts by repository and owner.

Three patterns are always reported.  Further candidates, strings that look random or
carry the mark of a token format, are reported only if few owners have them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from foldwise.session import Scratch

#: A secret that more owners publish is an example.
MOST_OWNERS = 2
#: Bits of entropy a character that a live credential has at least.
LEAST_ENTROPY = 3.0

#: What is always reported: pattern, the group that holds the secret, its least length.
BASE = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", re.A, 0, 18),
    "hex": (r"[0-9a-f]{16,}", re.A, 0, 16),
}
#: What is reported only where few owners have it.
MORE = {
    "key_block": (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", re.A, 0, 64),
    "marked": (r"\b(?:gh[opsu]_|xox[abps]-|sk_live_|eyJ)[A-Za-z0-9_.-]{16,}", re.A, 0, 20),
    "random": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", re.A, 0, 24),
}
KINDS = [*BASE, *MORE]
_PATTERNS = [(re.compile(text, flags), group, least) for text, flags, group, least in [*BASE.values(), *MORE.values()]]
_MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", re.S)

#: Secrets that make up at least one in so many finds are looked up by themselves; there are at most so many.
COMMON = 1000


def entropy(text: str) -> float:
    """Bits a character."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _found(text: str | None) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Index of the kind, start, end, digest and whether it looks live, for every candidate of a text."""
    taken: list[tuple[int, int]] = []
    for kind, (pattern, group, least) in enumerate(_PATTERNS):
        for match in pattern.finditer(text or ""):
            secret, (start, end) = match[group], match.span()
            if len(secret) < least:
                continue
            if kind >= len(BASE):
                # One secret is reported once, and a long word or number is none.
                if any(start < b and a < end for a, b in taken) or KINDS[kind] == "random" and not _MIXED.match(secret):
                    continue
            taken.append((start, end))
            yield kind, start, end, hashlib.sha256(secret.encode("utf-8", "replace")).digest(), entropy(secret) >= LEAST_ENTROPY


_CANDIDATES = "kind array<int>, start array<int>, end array<int>, secret array<binary>, random array<boolean>"


def _candidates(texts: pd.Series) -> pd.DataFrame:
    names = [column.split()[0] for column in _CANDIDATES.split(", ")]
    rows = [list(map(list, zip(*_found(text), strict=True))) or [[]] * len(names) for text in texts]
    return pd.DataFrame(rows, columns=names)


def secret_owners(found: DataFrame) -> DataFrame:
    """For each secret of ``found`` (secret, owner, repository): n_owners, n_repositories and n_found.

    Finds are counted by repository first, then by owner, so no step meets all finds of
    one secret.  A missing owner or repository counts as one of its own.
    """
    repositories = found.groupBy("secret", "owner", "repository").agg(F.count("*").alias("n"))
    owners = repositories.groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
    return owners.groupBy("secret").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"), F.sum("n").alias("n_found")
    )


def _with_owners(found: DataFrame) -> DataFrame:
    """``found`` with n_owners and n_repositories of each secret."""
    owners = secret_owners(found)
    common = F.broadcast(owners.where(F.col("n_found") * COMMON >= found.count()).drop("n_found"))
    rare = found.join(common, "secret", "left_anti").join(owners.drop("n_found"), "secret")
    return found.join(common, "secret").unionByName(rare)


def secret_scan(
    spark: SparkSession, docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the columns named): the secrets in its text.

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of these spans;
    spans, all secrets as kind:start:end in code points, by start and then in the order
    of KINDS; n_live, the secrets that look random and belong to at most ``most_owners``
    owners; and n_copied, those that more owners publish.

    A null or empty text has no secrets; a null owner or repository counts as one of its
    own; repeated rows are counted as finds in one repository; an empty table gives an
    empty result; other columns are ignored.
    """
    scratch = Scratch(spark, "secrets")
    texts = scratch.table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            pandas_udf(_candidates, _CANDIDATES)("text").alias("found"),
        ),
        "candidates",
    )
    found = texts.select(
        "row", "doc_id", "owner", "repository",
        F.expr("inline(arrays_zip(found.kind, found.start, found.end, found.secret, found.random))"),
    )
    span = F.struct("start", "kind", "end", (F.col("n_owners") <= most_owners).alias("owned"), "random")
    some = (
        _with_owners(found)
        .where((F.col("kind") < len(BASE)) | (F.col("n_owners") <= most_owners))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(span)).alias("found"))
    )
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: F.Column) -> F.Column:
        texts = F.transform(spans, lambda x: F.concat_ws(":", names[x.kind], x.start, x.end))
        return F.coalesce(F.array_join(texts, ","), F.lit(""))

    def of_kind(k: int) -> Callable[[F.Column], F.Column]:
        return lambda x: x.kind == k

    def count(test: Callable[[F.Column], F.Column]) -> F.Column:
        return F.coalesce(F.size(F.filter("found", test)), F.lit(0)).cast("long")

    return (
        texts.select("row", "doc_id")
        .join(some, "row", "left")
        .select(
            "doc_id",
            *(count(of_kind(k)).alias(f"n_{kind}") for k, kind in enumerate(BASE)),
            F.sha2(joined(F.filter("found", lambda x: x.kind < len(BASE))), 256).alias("base_sha256"),
            joined(F.col("found")).alias("spans"),
            count(lambda x: x.owned & x.random).alias("n_live"),
            count(lambda x: ~x.owned).alias("n_copied"),
        )
    )
