"""storyloom: find and summarize the stories in a large news archive with Spark.

The package turns a raw crawl of news articles into cleaned, noun-reduced
period tables, builds count and TF-IDF features, groups articles into stories
with Euclidean or spherical k-means, labels each story with keywords, finds
topics with LDA, projects articles with PCA and scores clusterings by inertia
and silhouette.  Every step is a DataFrame-to-DataFrame function whose work
runs on Spark executors; the Spark driver only holds scalars and model-sized
data.

Subpackages:

* ``sources``   - readers for the archive, tagged articles and word lists,
                  and the writers for period tables, CSV and text reports.
* ``functions`` - column expressions (text cleaning, tokens, dates).
* ``operators`` - relational building blocks: periods, cleaning, nouns,
                  features, k-means, evaluation, topics, projection, labels.
* ``plans``     - end-to-end jobs that read tables from a folder and return
                  or store results.
* ``streaming`` - the continuous form of corpus preparation.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
