"""Item-based collaborative filtering, content similarity, and the routing between them."""
