"""The corpus operators' command line: `python -m speclake.llm <job> ...`.

Jobs read Parquet tables and write to a new folder, so that one job's target can be the next one's documents.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from speclake.llm.decontamination import Tiling, decontaminate
from speclake.llm.jaccard_join import Similarity, drop_near_duplicates
from speclake.llm.language import fit_language_filters, identify_language
from speclake.llm.line_dedup import dedup_lines
from speclake.llm.mixing import Mix, Source, mix_documents
from speclake.llm.neighbours import build_index, calibrate, find_nearest_neighbours
from speclake.llm.sharding import assign_shards, write_shards
from speclake.llm.token_counts import count_tokens, load_vocabulary
from speclake.llm.toxicity import drop_toxic, fit_toxicity
from speclake.llm.warc import find_captures, read_captures, write_archive
from speclake.session import build_session
from speclake.sources.files import literal_path, resolve_hadoop_path
from speclake.sources.scratch import temporary_tables

PATH_HELP = {
    "documents": "a table with doc_id and text",
    "examples": "a table of text and lang to learn the languages from",
    "labels": "a table of doc_id and toxic, 0 or 1, for some of the documents",
    "benchmark": "a table of item_id and text",
    "tokenizer": "the JSON file of a byte-level BPE tokenizer",
    "pages": "a table of page_id, url and html",
    "archive": "a folder that the job archive wrote",
    "urls": "a table with the column url",
    "embeddings": "a table of vec_id and embedding",
    "queries": "a table of the vec_id and embedding to find neighbours for",
    "target": "the folder to write to, which must not exist yet",
}


class Jobs:
    """The jobs, bound to a session and to the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def identify_language(self) -> None:
        """Add each document's language and its score."""
        self._write(
            identify_language(
                self._read("documents"), fit_language_filters(self._read("examples"))
            )
        )

    def count_tokens(self) -> None:
        """Add each document's number of tokens."""
        self._write(
            count_tokens(self._read("documents"), load_vocabulary(self.args.tokenizer))
        )

    def drop_toxic(self) -> None:
        """Keep the documents that a model learned from the labels does not find toxic."""
        documents = self._read("documents")
        self._write(
            drop_toxic(
                documents,
                fit_toxicity(documents, self._read("labels")),
                self.args.threshold,
            )
        )

    def drop_near_duplicates(self) -> None:
        """Keep the first document of each group of near copies."""
        self._write(
            drop_near_duplicates(
                self._read("documents"),
                Similarity(self.args.width, self.args.threshold),
            )
        )

    def dedup_lines(self) -> None:
        """Remove the lines that nearly repeat an earlier line of the corpus."""
        self._write(dedup_lines(self._read("documents"), max_edits=self.args.max_edits))

    def decontaminate(self) -> None:
        """Keep the documents that leak no item of the benchmark."""
        tiling = Tiling(self.args.min_match, self.args.threshold)
        self._write(
            decontaminate(self._read("documents"), self._read("benchmark"), tiling)
        )

    def mix(self) -> None:
        """Repeat or leave out documents until each value of the column source has its share of the words."""
        mix = Mix(
            dict(self.args.weights),
            self.args.budget,
            self.args.max_copies,
            self.args.seed,
        )
        self._write(mix_documents(self._read("documents"), mix))

    def shard(self) -> None:
        """Pack the documents into <target>/shard=N, with equal texts side by side."""
        sharded = assign_shards(
            self._read("documents"),
            shards=self.args.shards,
            capacity=self.args.capacity,
        )
        write_shards(sharded, self.args.target)

    def archive(self) -> None:
        """Write the pages as WARC files with an index by URL."""
        write_archive(self._read("pages"), self.args.target)

    def fetch(self) -> None:
        """Read the captures of some URLs from an archive."""
        captures = find_captures(
            self._read("urls"), self.args.archive, prefix=self.args.prefix
        )
        self._write(read_captures(captures, self.args.archive))

    def neighbours(self) -> None:
        """Find each query's nearest embeddings."""
        index = build_index(self._read("embeddings"))
        queries = self._read("queries")
        visits, recall = calibrate(index, queries, self.args.count, self.args.recall)
        print(
            f"Visiting {visits} of {len(index.leaf_sizes)} leaves gave sampled queries a recall of {recall:.3f}."
        )
        self._write(find_nearest_neighbours(index, queries, self.args.count, visits))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(getattr(self.args, name)))

    def _write(self, table: DataFrame) -> None:
        table.write.parquet(self.args.target)


def source_weight(text: str) -> tuple[Source, float]:
    """Read `SOURCE=WEIGHT`. Without a name, the weight is that of the documents that have no source."""
    source, weight = text.rsplit("=", 1)
    return source or None, float(weight)


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per job."""
    root = argparse.ArgumentParser(
        prog="speclake.llm", description="Jobs that prepare a training corpus on Spark."
    )
    commands = root.add_subparsers(required=True, metavar="job")

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in (*paths, "target"):
            command.add_argument(f"--{name}", required=True, help=PATH_HELP[name])
        return command

    add(Jobs.identify_language, "documents", "examples")
    add(Jobs.count_tokens, "documents", "tokenizer")
    toxic = add(Jobs.drop_toxic, "documents", "labels")
    toxic.add_argument(
        "--threshold",
        type=float,
        default=0.3,
        help="the score from which a document goes",
    )
    copies = add(Jobs.drop_near_duplicates, "documents")
    similarity = Similarity()
    copies.add_argument(
        "--width", type=int, default=similarity.width, help="the words in a shingle"
    )
    copies.add_argument(
        "--threshold",
        type=float,
        default=similarity.threshold,
        help="the least Jaccard similarity",
    )
    add(Jobs.dedup_lines, "documents").add_argument(
        "--max-edits", type=int, default=1, help="in characters"
    )
    leaks = add(Jobs.decontaminate, "documents", "benchmark")
    tiling = Tiling()
    leaks.add_argument(
        "--min-match",
        type=int,
        default=tiling.min_match,
        help="the fewest words in a shared passage",
    )
    leaks.add_argument(
        "--threshold",
        type=float,
        default=tiling.threshold,
        help="the share of an item that is a leak",
    )
    mix, usual = add(Jobs.mix, "documents"), Mix({})
    mix.add_argument(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        help="such as web=3 books=1",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=usual.budget,
        help="as a multiple of the corpus's words",
    )
    mix.add_argument(
        "--max-copies", type=int, default=usual.max_copies, help="of any one document"
    )
    mix.add_argument("--seed", type=int, default=usual.seed)
    extent = add(Jobs.shard, "documents").add_mutually_exclusive_group(required=True)
    extent.add_argument("--shards", type=int, help="fill this many shards evenly")
    extent.add_argument(
        "--capacity",
        type=int,
        help="fill as few shards as possible with this many bytes of text",
    )
    add(Jobs.archive, "pages")
    add(Jobs.fetch, "archive", "urls").add_argument(
        "--prefix", action="store_true", help="also URLs that extend them"
    )
    search = add(Jobs.neighbours, "embeddings", "queries")
    search.add_argument(
        "--count", type=int, default=10, help="the neighbours for each query"
    )
    search.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="the share of the true neighbours to find",
    )
    return root


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Wrong settings or a target that exists end the program with a one-line message."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    fs, target = resolve_hadoop_path(spark, args.target)
    if fs.exists(target):
        raise SystemExit(f"speclake.llm: {args.target} exists already.")
    try:
        with temporary_tables():
            args.job(Jobs(spark, args))
    except ValueError as problem:
        raise SystemExit(f"speclake.llm: {problem}") from problem
    print(f"Wrote {args.target}.")
