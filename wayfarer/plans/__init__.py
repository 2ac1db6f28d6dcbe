"""Jobs: each reads the stored tables under a folder and composes the operators."""
