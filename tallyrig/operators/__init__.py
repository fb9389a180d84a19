"""DataFrame-to-DataFrame operators; each composes built-in Spark expressions and shuffles."""
