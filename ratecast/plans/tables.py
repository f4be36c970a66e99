"""The tables of one data folder, read with declared schemas.

A data folder holds ``ratings_train`` and ``ratings_holdout`` (the rating and
request exports, all text) and the ``business``, ``users``, ``checkins`` and
``reviews`` records, one file or folder each.  :class:`Tables` reads them and
derives the cleaned views every analysis starts from.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import similarity
from ratecast.sources import ratings as rr
from ratecast.sources import readers

#: Part of the name of every stored table; raise it when cleaning or feature rules change.
RULES_VERSION = "2"


@dataclass
class Tables:
    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, init=False, repr=False)

    def _path(self, name: str, fmt: str | None = None) -> str:
        ext = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}[fmt or self.fmt]
        return f"{self.folder.rstrip('/')}/{name}{ext}"

    @property
    def records_fmt(self) -> str:
        """Records come as JSON Lines next to CSV exports, else in the folder's format."""
        return "json" if self.fmt == "csv" else self.fmt

    # Raw inputs.
    def ratings_raw(self) -> DataFrame:
        return readers.read_rating_export(self.spark, self._path("ratings_train"), self.fmt)

    def holdout_raw(self) -> DataFrame:
        return readers.read_rating_export(self.spark, self._path("ratings_holdout"), self.fmt)

    def pairs_raw(self) -> DataFrame:
        return readers.read_pair_export(self.spark, self._path("ratings_holdout"), self.fmt)

    def business(self) -> DataFrame:
        return readers.read_business(self.spark, self._path("business", self.records_fmt), self.records_fmt)

    def users(self) -> DataFrame:
        return readers.read_users(self.spark, self._path("users", self.records_fmt), self.records_fmt)

    def checkins(self) -> DataFrame:
        return readers.read_checkins(self.spark, self._path("checkins", self.records_fmt), self.records_fmt)

    def reviews(self) -> DataFrame:
        return readers.read_reviews(self.spark, self._path("reviews", self.records_fmt), self.records_fmt)

    # Cleaned views.
    def ratings(self) -> DataFrame:
        """Valid training ratings, one per trimmed pair.

        The cleaned ratings feed many steps of one analysis (means,
        candidates, similarity), so they are written once per version of the
        raw export and read back: the raw scan and the de-duplicating shuffle
        run once, not once per use.
        """
        return self._stored("ratings", "ratings_train", lambda: rr.clean_ratings(self.ratings_raw()))

    def requests(self) -> DataFrame:
        """Distinct trimmed hold-out requests (stars never read), stored like :meth:`ratings`."""
        return self._stored("requests", "ratings_holdout", lambda: rr.requests(self.pairs_raw()))

    def _stored(self, name: str, source: str, build, keys: list[str] | None = None) -> DataFrame:
        """A table written once per version of its source; with ``keys``, so that joins on them do not shuffle it."""
        if name not in self._cache:
            from ratecast.operators.model import write_by_key, write_once
            from ratecast.session import input_signature, stable_dir

            key = f"{input_signature(self.spark, self._path(source))}-r{RULES_VERSION}"
            base = stable_dir(self.spark, "tables", f"{name}-{key}")
            self._cache[name] = (write_by_key(self.spark, build(), base, keys) if keys
                                 else self.spark.read.parquet(write_once(self.spark, build(), base)))
        return self._cache[name]

    def similarity(self, kind: str = "corated") -> DataFrame:
        """Similarity of all business pairs with a common rater, stored so that its self-join runs once."""
        measure = {"corated": similarity.corated_pearson, "all_ratings": similarity.all_ratings_pearson}[kind]
        return self._stored(f"similarity-{kind}", "ratings_train", lambda: measure(self.ratings()), ["lo", "hi"])

    def running_weights(self) -> DataFrame:
        """The similarity after each co-rater, and the number of co-raters, stored."""
        return self._stored("running-weights-counted", "ratings_train", lambda: similarity.prefix_pearson(self.ratings()), ["lo", "hi"])

    def version(self) -> str:
        """Name of this state of the training inputs and rules, for models and tables made from them."""
        from ratecast.session import input_signature

        paths = [self._path("ratings_train"), *[self._path(n, self.records_fmt) for n in ("business", "users", "checkins")]]
        seen = "|".join(input_signature(self.spark, path) for path in paths)
        return f"{hashlib.sha1(seen.encode()).hexdigest()[:16]}-r{RULES_VERSION}"

    def truth_rows(self) -> DataFrame:
        """Valid hold-out rows with their true stars, repeats kept."""
        return rr.truth_rows(self.holdout_raw())
