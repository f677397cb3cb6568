"""Run one corpus operator from a Parquet table of documents to a new folder. Nothing is ever overwritten."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import (
    decontamination,
    jaccard_join,
    minhash,
    packing,
    pitman_yor,
    quality,
    repeats,
    sharding,
    token_files,
    toxicity,
)
from tickerlake.llm.regions import RegionJoin
from tickerlake.llm.scratch import write_table
from tickerlake.llm.voronoi import Space
from tickerlake.session import get_session
from tickerlake.sources import filesystem


def fit_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train a toxicity chain on labelled documents and store it."""
    spark = docs.sparkSession
    cues = toxicity.CATEGORY_KEYWORDS if args.categories == ["toxic"] else None
    toxicity.fit_chain(
        docs, spark.read.parquet(args.labels), args.categories, cues
    ).save(spark, args.output)


def drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that a stored toxicity chain does not reject."""
    chain = toxicity.Chain.load(docs.sparkSession, args.model)
    write_table(toxicity.drop_toxic(docs, chain, args.threshold), args.output)


def fit_quality(docs: DataFrame, args: Namespace) -> None:
    """Train a quality model on labelled documents and store it."""
    spark = docs.sparkSession
    quality.fit_quality(
        docs, spark.read.parquet(args.labels), metadata=args.metadata
    ).save(spark, args.output)


def score_quality(docs: DataFrame, args: Namespace) -> None:
    """Add a stored quality model's score to every document."""
    write_table(
        quality.score_quality(
            docs, quality.Machine.load(docs.sparkSession, args.model)
        ),
        args.output,
    )


def perplexity(docs: DataFrame, args: Namespace) -> None:
    """Score all documents with a language model of those that meet a condition."""
    write_table(pitman_yor.score_documents(docs, F.expr(args.learn_from)), args.output)


def cluster(docs: DataFrame, args: Namespace) -> None:
    """List each document's cluster of near duplicates, found by MinHash."""
    write_table(minhash.find_near_duplicates(docs, percent=args.percent), args.output)


def deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near duplicates, found by the exact join."""
    write_table(
        jaccard_join.drop_near_duplicates(docs, join=RegionJoin(Space(args.percent))),
        args.output,
    )


def cut_repeats(docs: DataFrame, args: Namespace) -> None:
    """Cut the passages that a document with a smaller id has too."""
    write_table(repeats.remove_repeats(docs, args.window), args.output)


def decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop the documents that quote a benchmark, or only cut the quotations."""
    clean = (
        decontamination.cut_contaminated
        if args.cut
        else decontamination.drop_contaminated
    )
    write_table(
        clean(docs, docs.sparkSession.read.parquet(args.benchmark), args.window),
        args.output,
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write shards of equal row counts, clustered by several columns."""
    sharding.write_shards(docs, args.output, args.by, args.shards, then_by=["doc_id"])


def tokenise(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as compressed files."""
    token_files.write_token_files(docs, args.output, args.vocabulary, args.end_id)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Pack the documents' token ids into padded training sequences."""
    pieces = packing.pack_documents(
        docs, args.vocabulary, args.end_id, packing.Harmonic(args.capacity)
    )
    write_table(
        packing.assemble_sequences(pieces, args.capacity, args.pad_id), args.output
    )


def build_parser() -> ArgumentParser:
    """One command per function above, under the function's name with hyphens."""
    parser = ArgumentParser(prog="python -m tickerlake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[DataFrame, Namespace], None], **options: dict) -> None:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("documents", help="Parquet table with doc_id and text")
        own.add_argument("output", help="new folder for the result")
        for name, option in options.items():
            own.add_argument(
                f"--{name.replace('_', '-')}",
                required="default" not in option,
                **option,
            )
        own.set_defaults(run=run)

    labels = {"help": "Parquet table with doc_id and 0/1 label columns"}
    model = {"help": "folder that the matching fit command wrote"}
    percent = {
        "type": int,
        "default": Space.percent,
        "help": "least Jaccard similarity of near duplicates",
    }
    window = {"type": int, "help": "words in a row that count as a match"}
    tokens = {
        "vocabulary": {"help": "tokenizer file"},
        "end_id": {"type": int, "help": "id after each document"},
    }
    categories = {
        "nargs": "+",
        "default": ["toxic"],
        "help": "label columns in chain order; the last one rejects",
    }

    command(fit_toxicity, labels=labels, categories=categories)
    command(drop_toxic, model=model, threshold={"type": float, "default": 0.5})
    command(
        fit_quality,
        labels=labels,
        metadata={"nargs": "+", "default": [], "help": "numeric input columns"},
    )
    command(score_quality, model=model)
    command(
        perplexity,
        learn_from={"help": "SQL condition that picks the training documents"},
    )
    command(cluster, percent=percent)
    command(deduplicate, percent=percent)
    command(cut_repeats, window=window | {"default": repeats.WINDOW})
    command(
        decontaminate,
        benchmark={"help": "Parquet table with item_id and text"},
        window=window | {"default": decontamination.WINDOW},
        cut={
            "action": "store_true",
            "default": False,
            "help": "keep the rest of a quoting document",
        },
    )
    command(
        shard,
        by={"nargs": "+", "help": "columns that readers filter on"},
        shards={"type": int},
    )
    command(tokenise, **tokens)
    command(
        pack,
        **tokens,
        pad_id={"type": int},
        capacity={"type": int, "default": packing.Harmonic.capacity},
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. An output folder that exists is refused before any work is done."""
    args = build_parser().parse_args(argv)
    spark = get_session()
    if filesystem.exists(spark, args.output):
        raise FileExistsError(args.output)
    args.run(spark.read.parquet(args.documents), args)
