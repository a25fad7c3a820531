"""Text-corpus operators for preparing language-model training data.

Every operator takes a DataFrame of documents (an id and a text column) and returns a
DataFrame. Nothing else in the library imports this package."""
