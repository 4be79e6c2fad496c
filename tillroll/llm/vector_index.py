"""Distributed vector index using a Gaussian random projection, partitioned by the top levels of a kd-tree."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, lit, xxhash64

from tillroll.llm.batches import compute_offsets
from tillroll.llm.kd_tree import SpatialPartitioner, squared_distances_to_box
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.records import create_small_df

# Cap the index at 4,096 regions to bound the sample size and all collected or broadcast data.
_MAX_LEVELS = 12
_SAMPLE_PER_REGION = 64


@dataclass(frozen=True)
class Projection:
    """Gaussian random projection that reduces vectors of any length to ``dimensions`` components.

    Vectors are first mapped onto a sphere by adding one coordinate, which reduces maximum inner product search
    to nearest-neighbour search. That coordinate is 0 for a query, so its position equals its direction.
    """

    dimensions: int = 12
    seed: int = 0

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norm and the projected unit direction of each vector."""
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        return norms, vectors / norms[:, None] @ self._matrix(vectors.shape[1])[1:]

    def on_sphere(self, directions: np.ndarray, norm_ratios: np.ndarray) -> np.ndarray:
        """Return the projected sphere points, given each vector's norm as a fraction of the sphere's radius."""
        return directions * norm_ratios[:, None] + np.sqrt(
            np.maximum(1 - norm_ratios**2, 0)
        )[:, None] * self._matrix(0)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``norm`` and projected ``direction`` columns computed from the ``vector`` column."""

        @arrow_udf("norm double, direction array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(vectors).to_numpy()
            norms = np.empty(len(vectors))
            directions = np.empty((len(vectors), self.dimensions))
            for indices in (
                np.flatnonzero(lengths == length) for length in np.unique(lengths)
            ):
                norms[indices], directions[indices] = self.of(
                    to_matrix(vectors.take(indices))
                )
            return pa.StructArray.from_arrays(
                [norms, _to_list_array(directions)], ["norm", "direction"]
            )

        return df.withColumn("projected", project("vector")).select(
            *df.columns, "projected.*"
        )

    def _matrix(self, length: int) -> np.ndarray:
        """Build the projection matrix. Row 0 projects the extra coordinate and is the same for every length."""
        return np.random.default_rng(self.seed).standard_normal(
            (length + 1, self.dimensions)
        )


class VectorIndex:
    """Assigns a ``region``, its ``radius`` and a ``shard`` to materialized ``(id, norm, direction)`` rows.

    Regions are fitted on a sample of about 64 rows per region, then applied to all rows. A region with more than
    ``shard_rows`` rows, e.g. due to many identical vectors, is hash-partitioned by id into several shards.
    """

    def __init__(
        self, projected_df: DataFrame, projection: Projection, shard_rows: int
    ) -> None:
        row_count = max(projected_df.count(), 1)
        levels = min(((row_count - 1) // shard_rows).bit_length(), _MAX_LEVELS)
        is_sampled = (
            xxhash64("id", lit("sample")) / 2.0**64 + 0.5
            <= (_SAMPLE_PER_REGION << levels) / row_count
        )
        sample = pc.list_flatten(
            projected_df.where(is_sampled).select("direction").toArrow()[0]
        ).to_numpy()
        self._projection = projection
        self._regions = SpatialPartitioner(
            sample.reshape(-1, projection.dimensions), levels
        )

        region_stats_df = aggregate_by(
            self._locate(projected_df),
            ["region"],
            radius="max(norm)",
            n=f"ceil(count(*) / {shard_rows})",
        )
        regions = sorted(region_stats_df.collect())
        shard_offsets = compute_offsets([region.n for region in regions])[:-1].tolist()
        layout = [
            (*region, first_shard)
            for region, first_shard in zip(regions, shard_offsets, strict=True)
        ]
        ddl = "region long, radius double, shards long, first_shard long"
        self._layout = broadcast(
            create_small_df(projected_df.sparkSession, layout, ddl)
        )
        self.rows = self.place(projected_df)

    def place(self, projected_df: DataFrame) -> DataFrame:
        """Assign each row a ``region`` and ``shard``. The shard is null if the region has no indexed rows."""
        with_region_df = self._locate(projected_df).join(self._layout, "region", "left")
        return with_columns(
            with_region_df, shard="first_shard + pmod(xxhash64(id), shards)"
        )

    def within_reach(
        self, queries_df: DataFrame, squared_radius: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Pair each query ``id`` with every ``region`` and ``shard`` that may contain a score of at least its ``floor``.

        ``squared_radius`` maps a cosine threshold on the region's sphere to a squared search radius.
        """
        bounding_boxes = self._boxes()

        def find_candidate_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centres = to_matrix(batch["direction"])
                thresholds = batch["floor"].to_numpy() / batch["norm"].to_numpy()
                for region, radius, low, high in bounding_boxes:
                    ids = batch["id"].filter(
                        squared_distances_to_box(centres, low, high)
                        <= squared_radius(thresholds / radius)
                    )
                    yield pa.record_batch(
                        {"id": ids, "region": np.full(len(ids), region)}
                    )

        candidates_df = queries_df.select(
            "id", "norm", "direction", "floor"
        ).mapInArrow(find_candidate_regions, "id long, region long")
        shard_expr = "explode(sequence(first_shard, first_shard + shards - 1)) AS shard"
        return candidates_df.join(self._layout, "region").selectExpr(
            "id", "region", "shards", shard_expr
        )

    def _locate(self, projected_df: DataFrame) -> DataFrame:
        partitioner = self._regions

        @arrow_udf("long")
        def assign_region(directions: pa.Array) -> pa.Array:
            return pa.array(partitioner.of(to_matrix(directions)))

        return projected_df.withColumn("region", assign_region("direction"))

    def _boxes(self) -> list[tuple]:
        """Return each region with its radius and the min and max corners of its points' bounding box."""
        projection = self._projection

        @arrow_udf("array<double>")
        def map_to_sphere(directions: pa.Array, norm_ratios: pa.Array) -> pa.Array:
            return _to_list_array(
                projection.on_sphere(to_matrix(directions), norm_ratios.to_numpy())
            )

        points_df = self.rows.withColumn(
            "point", map_to_sphere("direction", col("norm") / col("radius"))
        )
        coordinates = [col("point")[axis] for axis in range(projection.dimensions)]
        bounds_df = points_df.groupBy("region", "radius").agg(
            array(*map(F.min, coordinates)), array(*map(F.max, coordinates))
        )
        return list(map(tuple, bounds_df.collect()))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
