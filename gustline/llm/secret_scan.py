"""Finding credentials, and telling leaked ones from copied examples by who holds them.

A string that many unrelated owners hold comes from a tutorial or a test suite. One that a single
owner holds, in however many repositories, may well be live. Only built-in functions are used, and
candidates leave the scan only as hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.corpus import doc_id, text_or_empty
from gustline.operators.joins import skew_join
from gustline.session import materialize


@dataclass(frozen=True)
class Detector:
    """One kind of secret.

    Attributes:
        kind: Its name in results.
        pattern: A Java regular expression whose one group is the secret and ends the match.
        least_length: A match with a shorter secret is dropped, though it still consumes its text.
        marks_match: Whether a finding spans the whole match, and not only the secret in it.
    """

    kind: str
    pattern: str
    least_length: int
    marks_match: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        marks_match=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16),
    Detector("hex", r"([0-9a-f]{32}[0-9a-f]*)", 32),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector("github", r"(gh[oprsu]_[A-Za-z0-9]+)", 40),
    Detector("slack", r"(xox[abprs]-[0-9][A-Za-z0-9-]+)", 20),
    Detector("stripe", r"([rs]k_live_[A-Za-z0-9]+)", 24),
    Detector("google", r"(AIza[\w-]+)", 39),
    Detector("jwt", r"(eyJ(?<![\w-]eyJ)[\w-]+\.eyJ[\w-]+\.[\w-]+)", 40),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 6),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([\w+/=\s]*[\w+/=])", 32
    ),
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class SecretScanResult:
    """The outcome of ``scan_secrets``.

    Attributes:
        candidates: One row for each distinct secret: ``candidate`` (its SHA-256), its numbers of
            ``repositories`` and ``owners``, and a ``verdict``. That is ``copied_example`` if it is
            widespread, else ``placeholder`` if it does not look real, else ``owner_specific`` if
            one owner holds it, and else ``shared``.
        documents: One row for each input row: ``doc_id`` and its ``findings``, ordered by start and
            then by detector. A finding has ``start`` and ``end`` (code points from 0, the end
            exclusive), ``kind``, and the columns of its candidate.
    """

    candidates: DataFrame
    documents: DataFrame


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> SecretScanResult:
    """Scan every whole text once, and judge each candidate by its spread over the whole corpus.

    Matches of one kind are leftmost and do not overlap; those of different kinds may. A null or
    empty text has no findings. All null owners count as one, and so do an owner's null
    repositories. Repeated rows each get their findings but add no repository or owner. An empty
    corpus gives no rows, and other columns are ignored. The finding of an assignment begins at its
    keyword, but its candidate is the value alone.

    Args:
        repository: The column that names a document's repository among those of its owner.
        owner: The column that names its owner.
        example_owners: A candidate is widespread if at least this many owners hold it,
        example_repositories: and it lies in at least this many repositories.
    """
    matches = (
        _find_matches(text_or_empty(), *numbered) for numbered in enumerate(detectors)
    )
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            doc_id(),
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            F.concat(*matches).alias("matches"),
        )
    )
    has_matches = F.size("matches") > 0
    located = _locate_matches(scanned.filter(has_matches))
    candidates = _classify_candidates(
        scanned.select("repository", "owner", F.inline("matches")).filter(
            "long_enough"
        ),
        example_owners,
        example_repositories,
    )

    every_match = scanned.select(F.explode("matches.candidate").alias("candidate"))
    judged = skew_join(
        located, candidates, ["candidate"], "left", keys_like=every_match
    )
    finding = F.struct("start", "end", "kind", *candidates.columns).alias("finding")
    listed = F.collect_list(
        F.when(F.col("long_enough"), F.struct("start", "detector", finding))
    )
    found = judged.groupBy("row", "doc_id").agg(
        F.sort_array(listed)["finding"].alias("findings")
    )
    nothing = F.array().cast(found.schema["findings"].dataType)
    clean = scanned.filter(~has_matches).select("doc_id", nothing.alias("findings"))
    return SecretScanResult(candidates, found.drop("row").unionByName(clean))


def _find_matches(text: Column, number: int, detector: Detector) -> Column:
    """A detector's matches in order. ``advance`` is how far each ends after the one before."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )

    def described(part: Column) -> Column:
        secret = part["secret"]
        varied = F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARS
        return F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"] if detector.marks_match else secret).alias("length"),
            (F.length(secret) >= detector.least_length).alias("long_enough"),
            F.sha2(secret, 256).alias("candidate"),
            (varied & ~secret.rlike(_PLACEHOLDER_PATTERN)).alias("looks_real"),
        )

    # The text after the last match is a gap without a match.
    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), described
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """One row per match, with its position. A window spans no more than one document."""
    matches = scanned.select(
        "row", "doc_id", F.posexplode("matches").alias("place", "match")
    )
    so_far = Window.partitionBy("row", "detector").orderBy("place")
    return (
        matches.select("row", "doc_id", "place", "match.*")
        .withColumn("end", F.sum("advance").over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
    )


def _classify_candidates(
    matches: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    """Count in three narrowing steps, so that no task receives all holders of one candidate."""
    keys = ["candidate", "looks_real"]
    per_owner = (
        matches.select(*keys, "owner", "repository").distinct().groupBy(*keys, "owner")
    )
    spread = (
        per_owner.count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    widespread = (owners >= example_owners) & (repositories >= example_repositories)
    verdict = (
        F.when(widespread, "copied_example")
        .when(~F.col("looks_real"), "placeholder")
        .when(owners == 1, "owner_specific")
        .otherwise("shared")
    )
    return spread.select(
        "candidate", "repositories", "owners", verdict.alias("verdict")
    )
