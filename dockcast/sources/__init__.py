"""Table readers, feed-page decoding and the paged feed connector."""
