"""DataFrame-to-DataFrame analyses of a play log and a song catalog."""
