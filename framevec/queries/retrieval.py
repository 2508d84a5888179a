"""Search an archive's vectors and train indexes, quantizers and classifiers on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevec.features import PATCHES, POOLED, Feature
from framevec.operators.encode import encode_pooled_vectors
from framevec.operators.pooling import pool_frames
from framevec.plans import learning
from framevec.queries.archive import Archive
from framevec.retrieval.neighbours import find_approximate_neighbours
from framevec.retrieval.search import TopKSpec, exact_search, filter_valid_searches
from framevec.sources.decode import sample_videos


def _search_stored(
    archive: Archive, feature: Feature, one_per_video: bool
) -> DataFrame:
    searches = filter_valid_searches(
        archive.table("search_requests"), archive.dim(feature)
    )
    top_k_spec = TopKSpec(
        feature.vector_column, feature.place, one_per_video=one_per_video
    )
    return exact_search(archive.current(feature), searches, top_k_spec)


def _video_vectors(archive: Archive) -> DataFrame:
    return pool_frames(
        archive.current(POOLED), archive.dim(POOLED), element_type="double"
    )


def search_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stored frames most similar to each query vector, within the query's folder."""
    return _search_stored(Archive(spark, data_dir), POOLED, one_per_video=False)


def search_videos_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos per query vector by best-matching patch, with its position."""
    return _search_stored(Archive(spark, data_dir), PATCHES, one_per_video=True)


def search_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos per query image by best-matching frame, encoded from raw files."""
    archive = Archive(spark, data_dir)
    encoder = archive.encoder()
    query_images = archive.table("search_requests").drop("query_vector")
    searches = filter_valid_searches(
        encode_pooled_vectors(query_images, encoder, "query_vector"), encoder.dim
    )
    # A repeated frame is scored only once, under its first frame_id, which would win the tie anyway.
    samples = encode_pooled_vectors(sample_videos(archive.videos()), encoder, "vector")
    matches = exact_search(
        samples, searches, TopKSpec("vector", POOLED.place, one_per_video=True)
    )
    return matches.withColumn("frame_id", matches["frame_id"].cast("int"))


def search_frames_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an index over the stored frames, then probe a few of its cells per query."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("index")
    learning.build_index(database, archive.current(POOLED), POOLED.vector_column)
    top_k_spec = TopKSpec(POOLED.vector_column, POOLED.place)
    return learning.search_index(database, archive.table("search_requests"), top_k_spec)


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each stored video."""
    videos = _video_vectors(Archive(spark, data_dir))
    neighbours = find_approximate_neighbours(
        videos, "video_path", "video_embeddings", k=5
    )
    return neighbours.withColumnRenamed("neighbour", "related_path")


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored frames into sixteen cells with k-means."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("cells")
    frames = archive.current(POOLED)
    assignments = learning.cluster_vectors(
        database, frames, POOLED.vector_column, n_cells=16
    )
    return assignments.select(*POOLED.place, "cell_no", "centre", "sq_distance")


def train_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize each stored patch to four bytes: eight blocks of sixteen codewords each."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("codes")
    patches = archive.current(PATCHES)
    quantized = learning.quantize_vectors(
        database, patches, PATCHES.vector_column, n_blocks=8, n_codewords=16
    )
    return quantized.select(*PATCHES.place, "codes", "rebuilt", "sq_error")


def reduce_vector_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored frame vectors to a quarter of their dimensions with PCA."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("projection")
    frames = archive.current(POOLED)
    return learning.reduce_dimensions(
        database, frames, POOLED.vector_column, share=0.25
    )


def classify_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the mean vectors of labelled videos and predict every video's category."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("classifier")
    labels = archive.table("video_labels")
    return learning.train_and_classify(
        database, _video_vectors(archive), labels, "video_embeddings"
    )
