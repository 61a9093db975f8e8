"""Operations that turn a crawl of documents and embeddings into training data.

Each module holds one operator over DataFrames; `jobs` applies them to a folder
of tables. Nothing outside this subpackage imports it.
"""
