"""Remove near-duplicates that no longer match because line dedup removed their shared lines.

Such a duplicate retains only the lines that differ slightly, so it is still a near-duplicate of
part of the first document. This can only be detected from the texts before line deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.near_dedup import cluster_near_duplicates
from matchlytics.llm.shingles import ShingleMatcher
from matchlytics.scaling.joins import broadcast_if_small
from matchlytics.sources.scratch import materialize, materialize_and_cleanup


def drop_remnants(
    docs: DataFrame, originals: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Deduplicate ``docs`` whose original texts are near-duplicates, keeping the lowest id.

    A row is matched to the text in ``originals`` that has the same ``doc_id`` and contains its
    longest line. Unmatched rows are kept, as are rows with a null id or text. Rows that share an id
    are kept or dropped together. All columns are preserved, and either table may be empty.
    """

    def find_duplicate_ids() -> DataFrame:
        lines = F.split("text", "\n")
        longest = F.array_max(
            F.transform(lines, lambda x: F.struct(F.octet_length(x), x))
        )
        hashes = docs.filter("text IS NOT NULL").select(
            "doc_id", F.xxhash64(longest).alias("mark")
        )
        line = F.col("line")
        sources = originals.select("doc_id", F.explode_outer(lines).alias("line"))
        sources = sources.select(
            "doc_id", F.xxhash64(F.octet_length(line), line).alias("mark")
        )
        matched = hashes.distinct().join(sources.distinct(), ["doc_id", "mark"], "semi")

        clusters = (
            cluster_near_duplicates(originals, matcher)
            .select("doc_id", "class_id")
            .distinct()
        )
        members = materialize(clusters.join(matched, "doc_id", "semi"))
        representatives = members.groupBy("class_id").agg(
            F.min("doc_id").alias("doc_id")
        )
        return members.select("doc_id").join(representatives, "doc_id", "anti")

    duplicate_ids = materialize_and_cleanup(docs.sparkSession, find_duplicate_ids)
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")
