"""DataFrame operators: rankings, visits and friendships, communities and reach."""
