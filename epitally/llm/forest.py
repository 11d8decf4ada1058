"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from epitally.session import scratch_folder


@dataclass(frozen=True)
class Forest:
    """A random forest with each tree stored as a nested SQL ``IF`` over the feature columns."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        n_trees: int,
        max_depth: int,
    ) -> "Forest":
        """Train trees on bootstrap samples and random feature subsets to predict a 0/1 ``label``."""
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=0
        )
        model_path = scratch_folder(train_df.sparkSession, "forest")
        classifier.fit(assembler.transform(train_df)).save(model_path)
        node_rows = train_df.sparkSession.read.parquet(f"{model_path}/data").collect()
        trees = [{} for _ in range(n_trees)]
        for row in node_rows:
            trees[row.treeID][row.nodeData.id] = row.nodeData
        return cls(
            tuple(_tree_to_sql(nodes, nodes[0], feature_cols) for nodes in trees)
        )

    def probability(self) -> Column:
        """Return the positive-class fraction in each row's leaf, averaged over all trees."""
        return expr(" + ".join(self.trees)) / len(self.trees)


def _tree_to_sql(nodes: dict[int, Row], node: Row, feature_cols: Sequence[str]) -> str:
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(1.0, sum(node.impurityStats))!r}D"
    name = feature_cols[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    left, right = (
        _tree_to_sql(nodes, nodes[n], feature_cols)
        for n in (node.leftChild, node.rightChild)
    )
    return f"IF({name} <= {threshold!r}D, {left}, {right})"
