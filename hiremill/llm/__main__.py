"""Run a predefined corpus query and show or save the result: ``python -m hiremill.llm QUERY --data FOLDER``."""

import argparse
from collections.abc import Sequence

from hiremill.llm import queries
from hiremill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicate_classes,
        queries.token_counts,
        queries.quality_scores,
        queries.packed_sequences,
        queries.embedding_duplicates,
        queries.bpe_round_trip,
        queries.deduplicated_lines,
        queries.formatted_conversations,
        queries.sharded_documents,
        queries.nearest_embeddings,
        queries.whitened_embeddings,
        queries.url_verdicts,
        queries.filter_interactions,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hiremill.llm",
        epilog="\n".join(
            f"{name:<24} {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
