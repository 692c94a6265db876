"""DataFrame-to-DataFrame operators over launch documents, launch lines and chat messages."""
