"""Operators that prepare web text for language-model training, each a distributed Spark job."""
