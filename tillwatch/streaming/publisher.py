"""Publish unscored transactions to the topic."""

import logging
from threading import Event

from pyspark.sql import DataFrame

from tillwatch.models.registry import LIVE
from tillwatch.models.scoring import THRESHOLD
from tillwatch.operators.joins import anti_join_history
from tillwatch.operators.messages import encode
from tillwatch.operators.predictions import get_unscored_transactions
from tillwatch.session import materialize
from tillwatch.sources.store import Store
from tillwatch.sources.table import Batch, Table
from tillwatch.sources.topic import Topic
from tillwatch.streaming.scorer import FIRST_SCORES, start_backlog_scorer

log = logging.getLogger(__name__)

POLL_SECONDS = 10.0


class Publisher:
    """Publishes a store's unscored transactions to a topic on every poll.

    Only the first poll compares the full tables. Later polls update the backlog incrementally
    from the transactions and predictions appended since the previous poll.
    """

    def __init__(self, store: Store, topic: Topic) -> None:
        self._store, self._topic = store, topic
        self._tables = store.table("raw_transactions"), store.table("predictions")
        self._backlog: DataFrame | None = None
        self._identities: list[str] = []
        self._seen: list[Batch] = []

    def publish(self) -> int:
        """Publish one message per unscored transaction and return the number delivered."""
        identities = [table.identity() for table in self._tables]
        latest_batches = [table.newest() for table in self._tables]
        if identities == self._identities:
            backlog_df = self._updated_backlog(
                has_loaded=latest_batches[0] != self._seen[0]
            )
        else:
            backlog_df = get_unscored_transactions(
                self._store.read("raw_transactions"), self._store.scored_ids()
            )
        self._backlog, self._identities, self._seen = (
            materialize(backlog_df),
            identities,
            latest_batches,
        )
        n_sent = (
            0 if self._backlog.isEmpty() else self._topic.publish(encode(self._backlog))
        )
        log.info("Sent %d transactions", n_sent)
        return n_sent

    def poll(self, stop_event: Event, seconds: float = POLL_SECONDS) -> None:
        """Publish periodically until `stop_event` is set. Failures are logged, not raised."""
        while not stop_event.is_set():
            try:
                self.publish()
            except Exception:
                log.exception("Publishing failed; the next poll will try again")
            stop_event.wait(seconds)

    def _updated_backlog(self, has_loaded: bool) -> DataFrame:
        new_transactions_df, new_predictions_df = map(
            Table.appended_since, self._tables, self._seen
        )
        pending_df = _exclude_scored(self._backlog, new_predictions_df)
        if (first_scores_table := self._store.partitioned(FIRST_SCORES)).exists():
            pending_df = _exclude_scored(pending_df, first_scores_table.read())
        if not has_loaded:
            return pending_df
        # Transactions loaded during the previous poll may already be in its backlog.
        new_pending_df = _exclude_scored(
            new_transactions_df, self._store.scored_ids()
        ).join(self._backlog, "id", "left_anti")
        # Each union adds partitions, so coalesce to keep the count from growing across polls.
        n_partitions = pending_df.sparkSession.sparkContext.defaultParallelism
        return pending_df.union(new_pending_df).coalesce(n_partitions)


def drain_backlog(
    store: Store, topic: Topic, model: str = LIVE, threshold: float = THRESHOLD
) -> DataFrame:
    """Alternately publish and score until the backlog is empty, and return the new predictions."""
    publisher = Publisher(store, topic)
    predictions_table = store.table("predictions")
    start_batch = latest_batch = predictions_table.newest()
    while publisher.publish():
        start_backlog_scorer(store, topic, model, threshold).awaitTermination()
        previous_batch = latest_batch
        latest_batch = predictions_table.newest()
        if latest_batch == previous_batch:
            raise RuntimeError("The published transactions don't reach the scorer")
    return predictions_table.appended_since(start_batch)


def _exclude_scored(transactions_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    return anti_join_history(
        transactions_df, predictions_df.selectExpr("transaction_id AS id"), ["id"]
    )
