"""DataFrame -> DataFrame transforms over topic records and changelogs."""
