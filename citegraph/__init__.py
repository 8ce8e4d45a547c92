"""citegraph: link prediction for citation networks, built on Spark SQL and MLlib.

Two families of jobs:

* classification: given candidate paper pairs, featurise them (TF-IDF dot
  products of abstracts and titles, shared authors, same journal) and
  predict with a random forest whether one paper cites the other;
* discovery: given only the papers, propose citations between papers whose
  hashed title bucket sets are similar and that fall in the same
  publication era, then score the proposals against a ground-truth file.

Every operator is a function from DataFrames to DataFrames (or Columns) so
that Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
