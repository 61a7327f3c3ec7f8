"""DataFrame -> DataFrame transforms. They read nothing and write nothing."""
