from hallscope.cli import main

main()
