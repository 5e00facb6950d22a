"""Train models on ``job_clicks_train`` and evaluate their recommendations on ``job_clicks_val``.

A model covers the candidates and vacancies with a valid training click. Recommendations are the
exact top-k over that set, excluding candidate-vacancy pairs already seen in training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gleaner.plans.clicks.jobs import load_function_index
from gleaner.sources.tables import read_table
from gleaner.storage import materialize, materialize_as_table, create_scratch_dir
