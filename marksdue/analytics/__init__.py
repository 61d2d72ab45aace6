"""Additional backlog analytics for managers, teachers and students."""
